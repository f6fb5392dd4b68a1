"""Sheet-feed jobs: article export, price summary, price-list join and condition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.operators import pricing, sheets
from resale_analytics.session import checkpoint_frame, fresh_output_dir
from resale_analytics.sources import csv_io
from resale_analytics.sources.tables import read_table

EXPORT_COLUMNS = ["product_id", "article_id", "product_url", "article_url", "domain", "price_eur", "state", "type",
                  "sub_category", "photos_count", "first_photo"]
ARTICLE_FILE_COLUMNS = sheets.ARTICLE_COLUMNS


def exported_articles(pages: DataFrame, registry: DataFrame, strict: bool = False) -> DataFrame:
    """Articles of the pages each run actually pages through, stamped with the registry
    domain of the run's brand (a miss gives a null domain, or fails in strict mode)."""
    kept = sheets.trimmed_sheet_pages(pages)
    products = sheets.sheet_products(pages).join(kept, sheets.PAGE_KEY, "left_semi")
    stamped = sheets.brand_domains(products, registry, strict=strict).withColumnRenamed("domain", "_reg_domain")
    return sheets.explode_articles(stamped.drop("brand_id"), domain=F.col("_reg_domain")).drop("_reg_domain")


def export_articles(spark: SparkSession, base: str) -> DataFrame:
    return exported_articles(read_table(spark, base, "sheet_pages"), read_table(spark, base, "brand_registry"))


def run_sheet_export(articles: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the article table (Parquet, plus the 27-column CSV) and the price summary CSV."""
    paths = {"articles": f"{out_dir}/articles", "articles_csv": f"{out_dir}/articles_csv",
             "summary_csv": f"{out_dir}/price_summary_csv"}
    articles.write.mode("errorifexists").parquet(paths["articles"])
    stored = articles.sparkSession.read.parquet(paths["articles"])
    csv_io.write_csv(stored.select(*ARTICLE_FILE_COLUMNS), paths["articles_csv"])
    csv_io.write_csv(pricing.price_summary(stored), paths["summary_csv"])
    return paths


def sheet_export(spark: SparkSession, base: str) -> DataFrame:
    """Sheet export job: writes the files, returns the exported article rows."""
    paths = run_sheet_export(export_articles(spark, base), fresh_output_dir(spark, "sheet_export"))
    return spark.read.parquet(paths["articles"]).select(*EXPORT_COLUMNS)


def price_summary(spark: SparkSession, base: str) -> DataFrame:
    return pricing.price_summary(export_articles(spark, base))


def _joined(spark: SparkSession, base: str) -> DataFrame:
    """Articles joined to list prices."""
    return pricing.join_prices(export_articles(spark, base), read_table(spark, base, "price_list"), keep_cents=True)


def join_prices(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base).select("article_id", "type", "state", *pricing.PRICE_COLUMNS)


def condition_price_matrix(spark: SparkSession, base: str) -> DataFrame:
    return pricing.condition_price_matrix(_joined(spark, base), dense=False)


def condition_report(spark: SparkSession, base: str) -> DataFrame:
    """Dense type-by-grade matrix in report order.  It reads the join twice, so that is stored first."""
    joined = checkpoint_frame(spark, _joined(spark, base))
    return pricing.order_by_condition(pricing.condition_price_matrix(joined, dense=True))


def collection_condition_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Resale price by type and grade; saves the matrix as CSV and returns it in report order."""
    report = condition_report(spark, base)
    out_dir = fresh_output_dir(spark, "collection_condition_analysis")
    report.write.parquet(f"{out_dir}/matrix")
    stored = spark.read.parquet(f"{out_dir}/matrix")
    csv_io.write_csv(stored.orderBy("ord").drop("ord").coalesce(1), f"{out_dir}/matrix_csv")
    return stored.orderBy("ord").drop("ord")


def order_by_condition(spark: SparkSession, base: str) -> DataFrame:
    return condition_report(spark, base).select("ord", "type", "condition", "price_resale_mean", "price_resale_count")


def resale_ratio_by_type(spark: SparkSession, base: str) -> DataFrame:
    return pricing.resale_ratio_by_type(_joined(spark, base))


def normalize_condition(spark: SparkSession, base: str) -> DataFrame:
    """Grades of every distinct raw state in the price list and the sheet choices."""
    sheet_states = sheets.fill_defaults(sheets.sheet_products(read_table(spark, base, "sheet_pages"))).select("state")
    states = read_table(spark, base, "price_list").select("state").unionByName(sheet_states)
    return pricing.distinct_states(states)


def cents_to_euros_report(spark: SparkSession, base: str) -> DataFrame:
    return pricing.cents_to_euro_columns(read_table(spark, base, "price_list"))


def unwrap_envelope(spark: SparkSession, base: str) -> DataFrame:
    return sheets.unwrap_envelope(read_table(spark, base, "sheet_pages"))


def explode_articles(spark: SparkSession, base: str) -> DataFrame:
    products = sheets.sheet_products(read_table(spark, base, "sheet_pages"))
    arts = sheets.explode_articles(products)
    return arts.select("run_id", "offset", "pos", "choice_pos", *sheets.ARTICLE_COLUMNS)


def fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    products = sheets.sheet_products(read_table(spark, base, "sheet_pages"), page_columns=["run_id", "offset"])
    return sheets.fill_defaults(products).select("run_id", "offset", "pos", "choice_pos", "sub_category", "state",
                                                 "type", "sub_category_origin")


def attach_brand_domain(spark: SparkSession, base: str) -> DataFrame:
    runs = read_table(spark, base, "sheet_pages").select("run_id", "brand_name").distinct()
    return sheets.brand_domains(runs, read_table(spark, base, "brand_registry")).select(
        "run_id", "brand_name", "brand_id", "domain")


def article_url_list(spark: SparkSession, base: str) -> DataFrame:
    products = sheets.sheet_products(read_table(spark, base, "sheet_pages"), page_columns=["run_id", "offset"])
    return sheets.article_url_list(products)

