"""Index encoding of categorical columns, ordered by descending frequency.

The index is a table that is built and applied by Spark jobs. Unlike a ``StringIndexer``, it does
not have to fit in one process, which matters for columns that accumulate misspelt labels.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    octet_length,
    struct,
    try_element_at,
    when,
)

from loanlens.functions.sql_text import quote_identifiers, quote_identifier
from loanlens.operators.counting import count_by
from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.operators.ordered import descending, with_rank
from loanlens.schema import CATEGORICAL_COLUMNS, MISSING_TEXT
from loanlens.sources.sinks import write_table

# Columns within these cardinality and value size limits use a map literal instead of a join.
INLINE_VALUES = 200
_INLINE_VALUE_BYTES = 16 * 1024

_SCHEMA = "column_name string, value string, n bigint, value_index int"


def build_category_index(
    rows: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the count ``n`` and ``value_index`` of each column's values in a single pass.

    Indexes start at 0 and are ordered by descending count, then by value. Nulls are counted as
    ``MISSING_TEXT``.
    """
    filled = rows.select(*columns).fillna(MISSING_TEXT)
    unpivoted = filled.unpivot([], list(columns), "column_name", "value")
    counts = count_by(unpivoted, "column_name", "value")
    ranked = with_rank(counts, [descending("n"), "value"], ["column_name"])
    return ranked.select(
        *counts.columns, (col("rank") - 1).cast("int").alias("value_index")
    )


@dataclass(frozen=True)
class CategoryNumbering:
    """A ``build_category_index`` table, with column cardinalities and inline lookup maps."""

    table: DataFrame
    sizes: Mapping[str, int]
    inline: Mapping[str, Mapping[str, int]]

    @classmethod
    def learn(
        cls, rows: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "CategoryNumbering":
        """Fit the category index on all rows. The target label is not used."""
        return cls._of(build_category_index(rows, columns), columns)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> "CategoryNumbering":
        """Load a category index written by ``save``."""
        return cls._of(spark.read.schema(_SCHEMA).parquet(path), columns)

    def save(self, path: str) -> None:
        """Write the category index as a Parquet table."""
        write_table(self.table, path)

    def with_indexes(self, rows: DataFrame) -> DataFrame:
        """Replace each categorical value with its index and add ``n_unseen``.

        Values not seen during fitting get the next free index and are counted in ``n_unseen``.
        """
        inline_lookups, indexes = {}, {}
        for name, size in self.sizes.items():
            value = coalesce(name, lit(MISSING_TEXT))
            if name in self.inline:
                index_map = from_json(
                    lit(json.dumps(self.inline[name])), "map<string, int>"
                )
                inline_lookups[name] = try_element_at(index_map, value)
            else:
                rows = self._join_index(rows.withColumn(name, value), name)
            indexes[name] = coalesce(name, lit(size))
        # Pass other columns through unaliased: Spark infers constraints from a downstream filter
        # for every combination of the aliases it depends on, which never finishes for 39 features.
        n_unseen_sql = " + ".join(
            f"int({quote_identifier(name)} IS NULL)" for name in self.sizes
        )
        return rows.withColumns(inline_lookups).withColumns(
            {**indexes, "n_unseen": expr(n_unseen_sql)}
        )

    def with_one_hot(self, indexed: DataFrame) -> DataFrame:
        """Add sparse ``<column>_onehot`` vectors to the output of ``with_indexes``.

        Each vector has one slot per value seen during fitting.
        """
        # Supply the cardinalities as metadata so the encoder does not scan the data for them.
        for name, size in self.sizes.items():
            indexed = indexed.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": size}}
            )
        # dropLast removes the slot that "keep" adds, so unseen values encode as all zeros.
        encoder = OneHotEncoder(
            inputCols=list(self.sizes),
            outputCols=[f"{name}_onehot" for name in self.sizes],
            handleInvalid="keep",
            dropLast=True,
        )
        return encoder.fit(indexed).transform(indexed)

    def _join_index(self, rows: DataFrame, name: str) -> DataFrame:
        column_index = self.table.where(col("column_name") == name).select(
            col("value").alias(name), "value_index"
        )
        joined = lookup(rows, column_index, [name], small=fits_broadcast(column_index))
        return joined.withColumn(name, col("value_index")).select(
            *quote_identifiers(rows.columns)
        )

    @classmethod
    def _of(cls, table: DataFrame, columns: Sequence[str]) -> "CategoryNumbering":
        can_inline = (
            (col("value_index") < INLINE_VALUES)
            & (octet_length("value") <= _INLINE_VALUE_BYTES)
            & is_valid_utf8("value")
        )
        inline_entries = collect_list(when(can_inline, struct("value", "value_index")))
        summary = table.groupBy("column_name").agg(count("*"), inline_entries).collect()
        sizes = dict.fromkeys(columns, 0) | {name: size for name, size, _ in summary}
        inline = {
            name: dict(values) for name, size, values in summary if len(values) == size
        }
        return cls(table, sizes, inline)
