"""Payloads with the standard schema use a fast path that gives the same results as a full parse."""

import json

from pyspark.sql import DataFrameWriter

from tallyhouse.model import FIELD_MAPPINGS, PARSED_FILES
from tallyhouse.operators import documents, payloads
from tallyhouse.plans import streams
from tests.support import answer, call, create_dataframe, collect_rows, write_tables


def test_standard_payload_does_not_require_variant_parsing(spark, monkeypatch):
    monkeypatch.setattr(
        documents,
        "parse_bodies",
        lambda bodies, _: payloads.parse_bodies(bodies, "false"),
    )
    payload = answer(
        "A",
        total="$1,200.50",
        lines=({"lineNo": "2", "extension": 1.5}, {"netPrice": "1E5"}),
    )
    [row] = documents.validate_documents(
        create_dataframe(spark, PARSED_FILES, [call(1, payload)])
    ).collect()
    assert (row.verdict, row.doc_no, row.total) == ("valid", "A", 1200.5)
    assert [(line.line_no, line.extension, line.net_price) for line in row.lines] == [
        (2, 1.5, None),
        (None, None, 15),
    ]


def test_fast_path_matches_equivalent_field_mapping_on_edge_cases(spark):
    # These payloads are synthetic, and many are intentionally malformed.
    line = {
        "lineNo": "<no>",
        "line": "<no>",
        "description": "<text>",
        "extension": "<amount>",
    }
    lines = ({"lineNo": "7"}, line, "<line>")
    template = json.dumps(
        answer(
            "<number>",
            total="<total>",
            lines=lines,
            customField="<group>",
            other="<other>",
        )
    )
    defaults = {
        "no": "1",
        "text": '"a"',
        "amount": "2",
        "number": '"N"',
        "total": "3",
        "other": "0",
    }
    defaults |= {"line": "{}", "group": "{}"}
    values = [
        "null",
        '""',
        "true",
        "-0",
        "7",
        "2.50",
        "1E5",
        '"1E5"',
        '"Infinity"',
        "1e400",
        "9" * 19,
        "[1]",
        "{}",
    ]
    values += [
        '"[1]"',
        '"{a}"',
        '"a|{"',
        r'"\u005b1"',
        r'"\ud800"',
        "NaN",
        "'a'",
        "01",
        r'"\x"',
        '"\t"',
        "9" * 1001,
    ]

    def render_payload(**overrides):
        text = template
        for placeholder, value in (defaults | overrides).items():
            text = text.replace(f'"<{placeholder}>"', value)
        return text

    baseline = render_payload()
    texts = [
        render_payload(**{placeholder: value})
        for placeholder in defaults
        for value in values
    ]
    texts += [
        baseline + suffix
        for suffix in (
            "",
            " junk",
            ",{}",
            ',"x":1',
            "]}",
            '],"x":[{}',
            f'],"parts":[{{}},{baseline}',
        )
    ]
    texts += [
        f'{baseline[:-1]},"{key}":{value}}}'
        for key in ("lineItems", "invoice", "_seal")
        for value in values[:13]
    ]
    texts += [
        "",
        "null",
        f"[{baseline}]",
        baseline[:-1],
        "\ufeff" + baseline,
        baseline.replace("lineItems", "LINEITEMS"),
    ]
    cases = [(text, doc_type) for text in texts for doc_type in ("invoice", "oa")]
    responses_df = create_dataframe(
        spark,
        PARSED_FILES,
        [
            call(n, text.encode(), doc_type=doc_type)
            for n, (text, doc_type) in enumerate(cases)
        ],
    )

    def validate_with_mapping(vendor):
        mapping = {
            "vendor": vendor,
            "grain": "header",
            "target_column": "po",
            "json_path": "invoice.poNo",
        }
        mappings_df = create_dataframe(
            spark,
            FIELD_MAPPINGS,
            [mapping | {"doc_type": doc_type} for doc_type in ("invoice", "oa")],
        )
        return {
            cases[row.pop("parse_id")]: row
            for row in collect_rows(
                documents.validate_documents(responses_df, mappings=mappings_df)
            )
        }

    fast_path_results = validate_with_mapping("OTHER")
    assert len({row["verdict"] for row in fast_path_results.values()}) == 6
    assert fast_path_results == validate_with_mapping("ACME")


def test_streamed_changes_are_validated_in_one_write_partitioned_by_batch(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "tables", parsed_files=[call(1, answer())])
    partition_columns = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        if "parseJson" in writer._df._jdf.queryExecution().optimizedPlan().toString():
            partition_columns.append(options.get("partitionBy"))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    assert (
        streams.stream_document_changes(spark, source, tmp_path / "store").count() == 1
    )
    assert partition_columns == ["batch"]
