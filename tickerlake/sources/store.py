"""All tables of the service behind one Spark format and its options."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import COMPANY_SCHEMA
from tickerlake.sources.price_store import FILE_FORMATS, load_price_table, read_price_store, upsert_prices
from tickerlake.sources.tables import conform


@dataclass(frozen=True)
class Store:
    """Where prices and companies are kept; every read and write goes through `format` and `options`.

    File formats keep each table in a folder under `root`.  For any other
    format, such as a keyed store's connector, `root` is not used and the option
    named by `table_option` tells the tables apart.
    """

    root: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    table_option: str = "table"

    def place(self, table: str) -> tuple[str | None, dict[str, object]]:
        """Path of a table, and the format and options that reach it."""
        if self.format in FILE_FORMATS:
            return f"{str(self.root).rstrip('/')}/{table}", {"format": self.format, "options": self.options}
        return None, {"format": self.format, "options": {**self.options, self.table_option: table}}

    def prices(self, spark: SparkSession) -> DataFrame:
        path, how = self.place("daily_price_record")
        return read_price_store(spark, path, **how)

    def companies(self, spark: SparkSession) -> DataFrame:
        path, how = self.place("company")
        reader = spark.read.schema(COMPANY_SCHEMA).format(how["format"]).options(**how["options"])
        return conform(reader.load(path) if path else reader.load(), COMPANY_SCHEMA)

    def load_prices(self, prices: DataFrame) -> DataFrame:
        """Replace the price table, after a check of its key."""
        path, how = self.place("daily_price_record")
        return load_price_table(prices, path, **how)

    def load_companies(self, companies: DataFrame) -> None:
        """Replace the company table."""
        path, how = self.place("company")
        writer = conform(companies, COMPANY_SCHEMA).write.format(how["format"]).options(**how["options"])
        if path:
            writer.mode("overwrite").save(path)
        else:
            writer.mode("append").save()

    def upsert_prices(self, updates: DataFrame, superseded: DataFrame | None = None) -> list[int]:
        """Replace or insert price rows by key, and drop those they supersede; returns the years written."""
        path, how = self.place("daily_price_record")
        return upsert_prices(updates, path, superseded=superseded, **how)
