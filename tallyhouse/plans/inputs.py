"""Readers for inputs shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    DOCUMENT_TYPES,
    DROP_FILES,
    FIELD_MAPPINGS,
    INVOICE_SUMMARY,
    OA_SUMMARY,
    PARSED_FILES,
    DocumentType,
)
from tallyhouse.operators.stored import union_all
from tallyhouse.sources.filesystem import arrow_can_open
from tallyhouse.sources.folders import (
    PendingFiles,
    list_tree,
    listed_in,
    parquet_catalog,
)
from tallyhouse.sources.tables import Tables, open_tables
from tallyhouse.workspace import materialize

READERS_PER_SPLIT_CONF = "spark.tallyhouse.readersPerSplit"

# Spark does not split input below MIN_SPLIT_BYTES, but BYTES_PER_READER of responses is enough work for a task.
MIN_SPLIT_BYTES = 4 << 20
BYTES_PER_READER = 1 << 19


def read_parser_responses(spark: SparkSession, source: str) -> DataFrame:
    """Read ``parsed_files``. Raw responses may contain bank details, so they are decoded without a shuffle.

    Decoding costs far more than reading. When the table is too small to give every core a split, several
    tasks read each split and each keeps a subset of its rows. ``READERS_PER_SPLIT_CONF`` overrides how many.
    """
    responses = open_tables(spark, source).read(PARSED_FILES)
    size_bytes = int(
        str(responses._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    num_tasks = min(
        size_bytes // BYTES_PER_READER, spark.sparkContext.defaultParallelism
    )
    num_readers = int(
        spark.conf.get(READERS_PER_SPLIT_CONF, None)
        or num_tasks // (size_bytes // MIN_SPLIT_BYTES + 1)
    )
    if num_readers <= 1:
        return responses
    sharded = union_all(
        responses.where(f"pmod(hash(parse_id), {num_readers}) = {shard}")
        for shard in range(num_readers)
    )
    # This always-true filter stops the optimizer from pushing the large decoding expression into every union branch.
    return sharded.where("spark_partition_id() >= 0")


def get_pending_files(
    spark: SparkSession,
    source: str,
    root_dir: str | None,
    manifest: str | None = None,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
) -> PendingFiles:
    """Return the files under ``root_dir`` if given, otherwise those in the ``drop_files`` table."""
    if root_dir or manifest:
        return PendingFiles.of_tree(
            read_tree_listing(spark, root_dir, manifest), root_dir, kinds
        )
    tables = open_tables(spark, source)
    return in_drop_files(tables, parquet_catalog(tables.read(DROP_FILES), kinds))


def in_drop_files(tables: Tables, catalog: DataFrame) -> PendingFiles:
    """Return the files in a ``parquet_catalog`` of ``drop_files``, shuffling contents only if tasks cannot read them directly."""
    if any(map(arrow_can_open, tables.paths(DROP_FILES))):
        return PendingFiles.in_parquet(catalog)
    return PendingFiles(materialize(catalog), table=tables.read(DROP_FILES))


def read_tree_listing(
    spark: SparkSession, root_dir: str | None, manifest: str | None
) -> DataFrame:
    """Return the paths under ``root_dir`` from the Parquet ``manifest`` if given, otherwise from a directory listing."""
    return (
        listed_in(spark.read.parquet(str(manifest)), root_dir)
        if manifest
        else list_tree(spark.range(1), root_dir)
    )


def read_vendor_mappings(spark: SparkSession, mappings: str | None) -> DataFrame | None:
    """Read vendor-specific field mappings from Parquet, or return None if no path is given."""
    return (
        spark.read.schema(FIELD_MAPPINGS.schema).parquet(str(mappings))
        if mappings
        else None
    )


def read_summaries(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the invoice and acknowledgement summary tables."""
    tables = open_tables(spark, source)
    return tables.read(INVOICE_SUMMARY), tables.read(OA_SUMMARY)
