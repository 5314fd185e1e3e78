"""Reading the raw input tables of the monitor."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stressline.session import prepare

# Raw inputs: price bars, CSV downloads, basket definitions, component
# weights, the filing lexicon, macro series downloads, the company
# directory, filing indexes and fetched filing documents.
INPUT_TABLES = (
    "price_bars",
    "price_payloads",
    "baskets",
    "component_weights",
    "lexicon_terms",
    "macro_payloads",
    "directory_payloads",
    "filing_index_payloads",
    "filing_documents",
)


@dataclass
class Inputs:
    """The raw tables of one run, read lazily from ``folder/<name>.parquet``.

    ``overrides`` replaces a table by a DataFrame (used to run the same job
    on a filtered or restated input).
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        prepare(self.spark)
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        return Inputs(self.spark, self.folder, {**self.overrides, name: df})

    @property
    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    @property
    def price_payloads(self) -> DataFrame:
        return self.table("price_payloads")

    @property
    def baskets(self) -> DataFrame:
        return self.table("baskets")

    @property
    def component_weights(self) -> DataFrame:
        return self.table("component_weights")

    @property
    def lexicon_terms(self) -> DataFrame:
        return self.table("lexicon_terms")

    @property
    def macro_payloads(self) -> DataFrame:
        return self.table("macro_payloads")

    @property
    def macro_releases(self) -> DataFrame:
        return self.table("macro_releases")

    @property
    def directory_payloads(self) -> DataFrame:
        return self.table("directory_payloads")

    @property
    def filing_index_payloads(self) -> DataFrame:
        return self.table("filing_index_payloads")

    @property
    def filing_index_snapshots(self) -> DataFrame:
        return self.table("filing_index_snapshots")

    @property
    def filing_documents(self) -> DataFrame:
        return self.table("filing_documents")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)
