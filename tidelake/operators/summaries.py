"""Summary reports with one row per column or per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.joins import union_all


def build_summary_rows(
    df: DataFrame, label_col: str, metrics_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute sets of identically named aggregates in one pass, returning one row per label."""
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        for label, metrics in metrics_by_label.items()
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding `table_name` as the first column."""
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
