"""Map columns to JSON paths in parser responses, using the standard layout and per-vendor overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.cleaning import (
    CleanedValue,
    clean_date,
    clean_number,
    clean_text,
)
from tallyhouse.functions.variants import Placeholders, path_steps
from tallyhouse.model import (
    DATE_TYPE,
    DOCUMENT_TYPES,
    LINE_ITEMS_PATH,
    TEXT_TYPE,
    DocumentType,
    Field,
)
from tallyhouse.operators.stored import aggregate

HEADER, LINE = "header", "line"

# The header-grain mapping target that overrides the path of the line items array.
LINE_ITEMS_TARGET = "lines"


@dataclass(frozen=True)
class TargetColumn:
    """A mapped column, with its definition in each of the document types being read."""

    grain: str
    per_type: Mapping[str, Field | None]

    @property
    def field(self) -> Field:
        return next(field for field in self.per_type.values() if field)

    @property
    def name(self) -> str:
        return self.field.name

    @property
    def applies(self) -> str:
        """SQL predicate that checks whether the row's document type has this column."""
        return f"doc_type IN ({quoted(doc_type for doc_type, field in self.per_type.items() if field)})"

    @property
    def default(self) -> str:
        """SQL expression for the column's default value."""
        return case_by_doc_type(
            {k: f and f.default and f"'{f.default}'" for k, f in self.per_type.items()}
        )

    def standard(self, template: str) -> str:
        """Return SQL that fills ``template`` with the standard path for the row's document type."""
        return case_by_doc_type(
            {
                k: f and f.path and template.format(f.path)
                for k, f in self.per_type.items()
            }
        )

    def clean(self, text: str, raw: str, placeholders: Placeholders) -> CleanedValue:
        if self.field.data_type == DATE_TYPE:
            return clean_date(text, placeholders)
        if self.field.data_type == TEXT_TYPE:
            return clean_text(text, raw, placeholders, keep_empty=self.grain == LINE)
        return clean_number(text, raw, self.field.data_type, placeholders)


def get_target_columns(
    grain: str, kinds: Sequence[DocumentType] = DOCUMENT_TYPES, remapped: bool = False
) -> list[TargetColumn]:
    """Return the mapped columns of one grain. With ``remapped``, include those only a custom mapping populates.

    Columns with the same name have the same data type across document types.
    """
    columns: dict[str, dict[str, Field | None]] = {}
    for doc_type in kinds:
        table = doc_type.summary if grain == HEADER else doc_type.lines
        for field in table.mapped + (table.on_request if remapped else []):
            columns.setdefault(field.name, dict.fromkeys(k.name for k in kinds))[
                doc_type.name
            ] = field
    return [TargetColumn(grain, per_type) for per_type in columns.values()]


def get_standard_paths(doc_type: DocumentType) -> list[str]:
    """Return the key paths loaded by the standard layout, such as ``lineItems[].qty``."""
    header_paths = [field.path for field in doc_type.summary.mapped]
    return header_paths + [
        f"{LINE_ITEMS_PATH}[].{field.path}" for field in doc_type.lines.mapped
    ]


def standard_paths_expr() -> str:
    """Return a SQL expression for the array of standard paths of the row's document type."""
    return case_by_doc_type(
        {
            doc_type.name: f"array({quoted(get_standard_paths(doc_type))})"
            for doc_type in DOCUMENT_TYPES
        }
    )


def with_path_overrides(
    rows: DataFrame, mappings: DataFrame, spelled: Callable[[str], str] = path_steps
) -> DataFrame:
    """Add ``own_paths``, a map from ``grain.column`` to its path override for the row's vendor and type.

    A mapping with a null vendor is the default for vendors with no override for that column. Mappings
    whose target column does not exist at their grain are ignored.
    """
    valid_targets = [
        f"{doc_type.name}.{HEADER}.{LINE_ITEMS_TARGET}" for doc_type in DOCUMENT_TYPES
    ]
    valid_targets += [
        f"{doc_type.name}.{grain}.{target.name}"
        for doc_type in DOCUMENT_TYPES
        for grain in (HEADER, LINE)
        for target in get_target_columns(grain, [doc_type], remapped=True)
    ]
    valid_mappings = mappings.selectExpr(
        "vendor",
        "doc_type",
        "grain || '.' || target_column AS target",
        f"{spelled('json_path')} AS path",
    ).where(f"doc_type || '.' || target IN ({quoted(valid_targets)})")
    path_map_expr = "map_from_entries(collect_set(struct(target, path)))"
    merged_expr = "map_zip_with(of_vendor, of_all, (target, own, common) -> coalesce(own, common))"
    return (
        rows.join(
            aggregate(valid_mappings, ["vendor", "doc_type"], of_vendor=path_map_expr),
            ["vendor", "doc_type"],
            "left",
        )
        .join(
            aggregate(
                valid_mappings.where("vendor IS NULL"),
                ["doc_type"],
                of_all=path_map_expr,
            ),
            "doc_type",
            "left",
        )
        .selectExpr(
            "* EXCEPT (of_vendor, of_all)",
            f"coalesce({merged_expr}, of_vendor, of_all) AS own_paths",
        )
    )


def with_loaded_paths(rows: DataFrame, mappings: DataFrame | None) -> DataFrame:
    """Add ``loaded_paths``: the standard paths of the row's document type, with vendor overrides applied."""
    if mappings is None:
        return rows.selectExpr("*", f"{standard_paths_expr()} AS loaded_paths")

    def resolve_path(grain: str, name: str, default_expr: str) -> str:
        return f"coalesce(own_paths['{grain}.{name}'], {default_expr})"

    prefixes = {
        HEADER: "''",
        LINE: resolve_path(HEADER, LINE_ITEMS_TARGET, f"'{LINE_ITEMS_PATH}'")
        + " || '[].'",
    }
    paths = ", ".join(
        prefixes[grain]
        + " || "
        + resolve_path(grain, target.name, target.standard("'{}'"))
        for grain in (HEADER, LINE)
        for target in get_target_columns(grain, remapped=True)
    )
    return with_path_overrides(rows, mappings, spelled=str).selectExpr(
        "* EXCEPT (own_paths)",
        f"array_distinct(array_compact(array({paths}))) AS loaded_paths",
    )


def case_by_doc_type(exprs_by_type: Mapping[str, str | None]) -> str:
    """Return SQL that selects an expression by the row's ``doc_type``. None maps to NULL."""
    exprs = {doc_type: expr or "NULL" for doc_type, expr in exprs_by_type.items()}
    if len(set(exprs.values())) == 1:
        return next(iter(exprs.values()))
    branches = " ".join(
        f"WHEN '{doc_type}' THEN {expr}" for doc_type, expr in exprs.items()
    )
    return f"CASE doc_type {branches} END"


def quoted(names: Iterable[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)
