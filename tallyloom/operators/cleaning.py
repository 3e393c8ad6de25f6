"""Select, rename, coerce, encode and unpivot columns."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, translate, when
from pyspark.sql.types import NumericType

from tallyloom.frames import column, quoted, require_columns
from tallyloom.functions.arrays import to_double_array
from tallyloom.functions.numeric import finite_or_null, indicator, nan_to_null
from tallyloom.functions.text import strip

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Rule:
    """A predicate that compares one column to a constant, such as ``Rule("rain", "<", 3)``."""

    name: str
    comparison: str
    bound: object

    def holds(self) -> Column:
        """Return true where the rule passes; null, NaN and infinite values fail."""
        is_numeric = isinstance(self.bound, (int, float)) and not isinstance(
            self.bound, bool
        )
        condition = _COMPARISONS[self.comparison](column(self.name), self.bound)
        valid_value = finite_or_null(self.name) if is_numeric else column(self.name)
        return valid_value.isNotNull() & condition

    def __str__(self) -> str:
        return f"{self.name} {self.comparison} {self.bound}"


def all_rules_pass(rules: Iterable[Rule]) -> Column:
    """Return true where every rule passes and false otherwise."""
    return reduce(operator.and_, (rule.holds() for rule in rules), lit(True))


def filter_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule."""
    require_columns(rows, [rule.name for rule in rules])
    return rows.where(all_rules_pass(rules))


def rule_label(
    rows: DataFrame, rules: Sequence[Rule], output_col: str = "label"
) -> DataFrame:
    """Add a label column that is 1 where every rule passes and 0 otherwise."""
    require_columns(rows, [rule.name for rule in rules])
    return rows.withColumn(output_col, all_rules_pass(rules).cast("int"))


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(rows, names)
    return rows.select(*map(quoted, names))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; unlike ``DataFrame.drop``, raise an error if one is missing."""
    require_columns(rows, names)
    return rows.drop(*names)


def numeric_columns(rows: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    numeric_names = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in exclude]


def select_numeric(rows: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(rows, numeric_columns(rows, exclude))


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, data_type in rows.dtypes if data_type == "double"]
    return rows.withColumns({name: nan_to_null(name) for name in double_cols})


def drop_missing(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the named columns."""
    require_columns(rows, names)
    return rows.dropna(subset=[quoted(name) for name in names])


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace their spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}.")
    return rows.toDF(*names)


def rename_synonyms(rows: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Rename header variants to their canonical name, coalescing columns that map to the same name."""
    variants: dict[str, list[Column]] = {}
    for name in rows.columns:
        variants.setdefault(synonyms.get(name, name), []).append(column(name))
    return rows.select(
        *(coalesce(*cols).alias(name) for name, cols in variants.items())
    )


def coerce_numeric(rows: DataFrame, protected: Sequence[str] = ()) -> DataFrame:
    """Cast string columns not in ``protected`` to double, treating a comma as the decimal separator.

    Non-numeric strings become null.
    """
    coerced = {}
    for name, data_type in rows.dtypes:
        if data_type == "string" and name not in protected:
            text = translate(strip(name), ",", ".")
            coerced[name] = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return rows.withColumns(coerced)


def replace_values(rows: DataFrame, name: str, replacements: Mapping) -> DataFrame:
    """Replace exactly matching values in one column; substrings are not replaced."""
    require_columns(rows, [name])
    return rows.replace(dict(replacements), subset=[quoted(name)])


def encode_binary(rows: DataFrame, positive_values: Mapping[str, object]) -> DataFrame:
    """Encode each named column as 1 where it equals its positive value and 0 otherwise."""
    require_columns(rows, positive_values)
    return rows.withColumns(
        {name: indicator(name, value) for name, value in positive_values.items()}
    )


def assemble_features(
    rows: DataFrame, names: Sequence[str], into: str = "features"
) -> DataFrame:
    """Assemble the named columns, in the given order, into a new array column of doubles."""
    require_columns(rows, names)
    return rows.withColumn(into, to_double_array(names))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_columns(
    rows: DataFrame,
    names: Sequence[str],
    id_cols: Sequence[str] = (),
    label: str = "column_name",
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and named column, returning ``id_cols``, ``label`` and ``value``."""
    require_columns(rows, [*id_cols, *names])
    values_sql = ", ".join(f"cast({quoted(name)} as {data_type})" for name in names)
    unpivoted_df = rows.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({values_sql})) as (_at, value)"
    )
    name = get(lit(list(names)), "_at").alias(label)
    return unpivoted_df.select(*map(quoted, id_cols), name, "value")


def attach_labels(
    features_df: DataFrame, labels_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Join labels to features on ``key``, using a full outer join to keep unmatched rows.

    ``status`` is ``labelled``, ``unlabelled`` or ``no_features``.
    """
    joined_df = features_df.withColumn("_has_features", lit(True)).join(
        labels_df, key, "full"
    )
    status = (
        when(col("_has_features").isNull(), "no_features")
        .when(column(label).isNull(), "unlabelled")
        .otherwise("labelled")
    )
    return joined_df.withColumn("status", status).drop("_has_features")
