"""Run the parser on files, cache its responses and report on usage. The parser is billed per call."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_date
from tallyhouse.model import DOCUMENT_TYPES, ID_TYPE, TEXT_TYPE, Table
from tallyhouse.operators.layout import quoted, get_standard_paths, with_loaded_paths
from tallyhouse.operators.payloads import HAS_RESPONSE
from tallyhouse.operators.skew import with_running_aggregates, join_per_key, rows_before
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.contents import Reader
from tallyhouse.sources.folders import PendingFiles, sha256_of
from tallyhouse.sources.journal import ResponseJournal, open_journal
from tallyhouse.sources.parsers import (
    DEFAULT_TIMEOUT_SECONDS,
    Parser,
    ParserPool,
    ParserResult,
    embedded_answer,
    prune_response,
)
from tallyhouse.sources.tables import TableStore
from tallyhouse.workspace import materialize, scratch_folder, task_count

CONTENT_KEY = ["content_sha256"]

READ_ERROR_MESSAGE = "file could not be read"

# Cached parser responses, pruned to the standard paths of all document types plus ``extra_paths``.
RESPONSE_CACHE = Table.of(
    "saved_answers",
    content_sha256=TEXT_TYPE,
    extra_paths="array<string>",
    answer="binary",
    payload_bytes=ID_TYPE,
    payload_sha256=TEXT_TYPE,
)

_STANDARD_PATHS = sorted(
    {path for doc_type in DOCUMENT_TYPES for path in get_standard_paths(doc_type)}
)

_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Extractor:
    """A parser with its concurrency limit and per-call timeout in seconds.

    Without ``max_calls``, each core makes one call at a time. For an I/O-bound parser, set it above
    the core count so that each task keeps several calls in flight.
    """

    parser: Parser = embedded_answer
    max_calls: int | None = None
    timeout: float = DEFAULT_TIMEOUT_SECONDS

    def call(
        self, files: PendingFiles, selected_files: DataFrame, journal: ResponseJournal
    ) -> DataFrame:
        """Parse ``selected_files``, given by address, ``file_path``, ``content_sha256`` and ``extra_paths``.

        The task that reads a file also parses it and prunes the response, so neither the file nor the
        raw response leaves the task. Each result is journaled before its call slot is reused.
        """
        spark = selected_files.sparkSession
        reader = files.reader
        concurrency = self.max_calls or task_count(spark)
        num_tasks = (
            min(concurrency, spark.sparkContext.defaultParallelism)
            if self.max_calls
            else concurrency
        )
        output_ddl = f"sent_path string, {RESPONSE_CACHE.schema}, parser_error string, answer_from string"
        arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_concurrency = len(
                range(TaskContext.get().partitionId(), concurrency, num_tasks)
            )
            with closing(
                ParserPool(self.parser, self.timeout, task_concurrency)
            ) as pool:
                results = _iter_extraction_results(
                    (file for batch in batches for file in batch.to_pylist()),
                    reader,
                    pool,
                    journal,
                )
                while rows := list(islice(results, _RESPONSES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return files.dealt(selected_files, num_tasks).mapInArrow(
            parse_partition, output_ddl
        )


def _iter_extraction_results(
    files: Iterator[dict], reader: Reader, pool: ParserPool, journal: ResponseJournal
) -> Iterator[dict]:
    """Yield one result per file. A file modified since hashing gets a read error and is left for the next run."""

    def save_result(parser_result: ParserResult) -> dict:
        result = parser_result.file | {"parser_error": parser_result.error}
        if (payload := parser_result.payload) is not None:
            response = prune_response(
                payload, _STANDARD_PATHS + result["extra_paths"]
            ).decode()
            result |= {
                "answer": response,
                "payload_bytes": len(payload),
                "payload_sha256": sha256_of(payload),
            }
        journal.save(result)
        return result

    try:
        for file in files:
            digest, extra_paths, source_info = (
                file["content_sha256"],
                file["extra_paths"],
                {"sent_path": file["file_path"]},
            )
            request = source_info | {
                "content_sha256": digest,
                "extra_paths": extra_paths,
                "answer_from": "parser",
            }
            if journaled_result := journal.find(digest, extra_paths):
                yield journaled_result | source_info
            elif not journal.is_running():
                raise InterruptedError(
                    "the run was stopped, or this executor cannot see its journal"
                )
            elif sha256_of(content := reader(file)) == digest:
                yield from map(save_result, pool.submit(request, content))
            else:
                yield request | {"parser_error": READ_ERROR_MESSAGE}
    except Exception:
        # In-flight calls are billed either way, so journal their responses for the retry to reuse.
        for parser_result in pool.finish():
            save_result(parser_result)
        raise
    yield from map(save_result, pool.finish())


def with_processing_order(files: DataFrame) -> DataFrame:
    """Add a 1-based ``run_order`` to routed files per vendor and type, sorted by name in code point order."""
    ranked = with_running_aggregates(
        files, ["vendor", "doc_type"], ["source_file", "file_path"], rank=rows_before()
    )
    return ranked.selectExpr("* EXCEPT (rank)", "rank + 1 AS run_order")


def build_extraction_report(
    files: PendingFiles, extractor: Extractor, store: TableStore | None = None
) -> DataFrame:
    """Parse once per content hash and return each file's response size and digest, or its error.

    If ``store`` is given, responses are cached there so that restarts and later loads are not billed again.
    """
    pending = _contents(files, None)
    spark = files.catalog.sparkSession
    if store:
        results = _get_cached_or_parse(files, pending, extractor, store)
    else:
        with open_journal(spark, scratch_folder(spark, "journal")) as journal:
            results = materialize(
                extractor.call(files, pending, journal).drop("answer")
            )
    return files.catalog.join(results, CONTENT_KEY, "left").selectExpr(
        "file_path",
        "content_sha256",
        "if(payload_bytes IS NULL, 'failed', 'ok') AS status",
        "payload_bytes",
        "payload_sha256",
        f"if(payload_bytes IS NULL, coalesce(parser_error, '{READ_ERROR_MESSAGE}'), NULL) AS error_text",
    )


def resolve_responses(
    files: PendingFiles,
    extractor: Extractor,
    store: TableStore,
    mappings: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the catalog with a pruned ``payload`` or a ``parser_error``, reusing existing responses.

    ``answer_from`` is the first that applies: ``history`` if that table has a call with a response,
    ``earlier_run`` if the store has a cached response covering all required paths, ``parser`` for the
    first file with its content hash, and otherwise ``copy``. New responses are saved on arrival regardless
    of content, so an interruption loses only in-flight calls. Failures are not cached; the next run retries them.
    """
    pending = _contents(files, mappings)
    history_dfs = []
    if history is not None:
        history_dfs.append(materialize(_lookup_history_responses(pending, history)))
        pending = pending.join(history_dfs[-1], CONTENT_KEY, "left_anti")
    responses = union_all(
        [*history_dfs, _get_cached_or_parse(files, pending, extractor, store)]
    )
    # Repartition explicitly: catalog rows are small, but reading each one's response is expensive.
    repartitioned = files.catalog.repartition(task_count(store.spark), "file_path")
    return repartitioned.join(responses, CONTENT_KEY, "left").selectExpr(
        *files.catalog.columns,
        "if(answer_from = 'parser' AND file_path != sent_path, 'copy', answer_from) AS answer_from",
        "answer AS payload",
        f"if(content_sha256 IS NULL, '{READ_ERROR_MESSAGE}', parser_error) AS parser_error",
    )


def _get_cached_or_parse(
    files: PendingFiles, waiting: DataFrame, extractor: Extractor, store: TableStore
) -> DataFrame:
    cache_hits = []
    if (tables := store.latest()).has(RESPONSE_CACHE):
        cache_hits.append(
            materialize(_lookup_cached_responses(waiting, tables.read(RESPONSE_CACHE)))
        )
        waiting = waiting.join(cache_hits[-1], CONTENT_KEY, "left_anti")
    with open_journal(store.spark, f"{store.root}/answer_journal") as journal:
        new_results = materialize(extractor.call(files, waiting, journal))
        if not (new_responses := new_results.where("answer IS NOT NULL")).isEmpty():
            store.update(lambda txn: txn.append({RESPONSE_CACHE: new_responses}))
    return union_all([*cache_hits, new_results])


def _contents(files: PendingFiles, mappings: DataFrame | None) -> DataFrame:
    """Return one row per content hash, with its first file and the non-standard paths its files require."""
    readable = with_loaded_paths(
        files.catalog.where("content_sha256 IS NOT NULL"), mappings
    )
    extra_paths_expr = f"array_except(loaded_paths, array({quoted(_STANDARD_PATHS)}))"
    return aggregate(
        readable,
        CONTENT_KEY,
        first=f"min(struct({', '.join(dict.fromkeys(['file_path', *files.address]))}))",
        extra_paths=f"sort_array(array_distinct(flatten(collect_set({extra_paths_expr}))))",
    ).select(*CONTENT_KEY, "extra_paths", "first.*")


def _lookup_history_responses(waiting: DataFrame, history: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def prune_payloads(payloads: pa.Array, extra_paths: pa.Array) -> pa.Array:
        rows = zip(payloads, extra_paths.to_pylist())
        return pa.array(
            [prune_response(p.as_py(), _STANDARD_PATHS + extra) for p, extra in rows],
            pa.binary(),
        )

    successful_calls = history.where(HAS_RESPONSE)
    first_calls = materialize(
        aggregate(successful_calls, CONTENT_KEY, parse_id="min(parse_id)").join(
            waiting, CONTENT_KEY
        )
    )
    reused = successful_calls.select("parse_id", "payload").join(
        first_calls, "parse_id"
    )
    pruned = reused.select(
        *CONTENT_KEY, prune_payloads("payload", "extra_paths").alias("answer")
    )
    return aggregate(
        pruned, CONTENT_KEY, answer="first(answer)", answer_from="'history'"
    )


def _lookup_cached_responses(waiting: DataFrame, cache: DataFrame) -> DataFrame:
    cache_hits = cache.join(
        waiting.withColumnRenamed("extra_paths", "needed"), CONTENT_KEY
    ).where("size(array_except(needed, extra_paths)) = 0")
    deduplicated = aggregate(
        cache_hits,
        CONTENT_KEY,
        saved="first(struct(answer, payload_bytes, payload_sha256))",
    )
    return deduplicated.selectExpr(
        *CONTENT_KEY, "saved.*", "'earlier_run' AS answer_from"
    )


def plan_extractions(files: PendingFiles, parsed: DataFrame) -> DataFrame:
    """Assign each file an action: ``reuse`` an earlier response, ``copy`` another pending file's, or ``extract``."""
    pending = files.catalog.select("file_path", *CONTENT_KEY)
    successful_calls = parsed.where(HAS_RESPONSE).select(*CONTENT_KEY, "parse_id")
    sources = aggregate(
        union_all([pending, successful_calls]),
        CONTENT_KEY,
        reuse_parse_id="min(parse_id)",
        first_path="min(file_path)",
    ).where("first_path IS NOT NULL")
    action_expr = """CASE
        WHEN reuse_parse_id IS NOT NULL THEN 'reuse'
        WHEN file_path = first_path THEN 'extract'
        ELSE 'copy'
    END"""
    return join_per_key(pending, sources, CONTENT_KEY).selectExpr(
        "file_path",
        "content_sha256",
        f"{action_expr} AS action",
        "reuse_parse_id",
        f"if({action_expr} = 'copy', first_path, NULL) AS copy_of",
    )


def calls(parsed: DataFrame) -> DataFrame:
    """Deduplicate parser calls by ``parse_id``, replacing the payload with an ``answered`` flag."""
    call_metadata = parsed.selectExpr(
        "* EXCEPT (payload)", f"{HAS_RESPONSE} AS answered"
    )
    return call_metadata.dropDuplicates(["parse_id"])


def find_failed_extractions(parsed: DataFrame) -> DataFrame:
    """Return the content hashes for which every call failed, with details of the latest call."""
    attempt_stats = aggregate(
        calls(parsed),
        CONTENT_KEY,
        answered="bool_or(answered)",
        attempts="count(*)",
        first_tried_at="min(parsed_at)",
        latest="max(struct(parsed_at, parse_id, vendor, doc_type, source_file, parser_error))",
    )
    return attempt_stats.where("NOT answered").selectExpr(
        "content_sha256",
        "latest.vendor",
        "latest.doc_type",
        "latest.source_file",
        "attempts",
        "first_tried_at",
        "latest.parsed_at AS last_tried_at",
        "latest.parser_error AS last_error",
    )


def compute_monthly_usage(parsed: DataFrame) -> DataFrame:
    """Count calls per vendor and UTC month, including failures and repeat calls for already parsed content."""
    parser_calls = materialize(calls(parsed)).selectExpr(
        "*", "struct(parsed_at, parse_id) AS turn"
    )
    first_responses = aggregate(
        parser_calls.where("answered"), CONTENT_KEY, first_answer="min(turn)"
    )
    calls_with_month = join_per_key(
        parser_calls, first_responses, CONTENT_KEY, "left"
    ).selectExpr("*", f"trunc({utc_date('parsed_at')}, 'month') AS month_start")
    return aggregate(
        calls_with_month,
        ["vendor", "month_start"],
        calls="count(*)",
        failed_calls="count_if(NOT answered)",
        repeat_calls="count_if(first_answer < turn)",
        wait_seconds="coalesce(sum(wait_seconds), 0)",
    )
