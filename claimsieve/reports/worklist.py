"""Worklists of flagged claims for claim handlers to review, sorted by descending amount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, floor, lit, row_number, struct

from claimsieve.functions.measures import finite_or_null
from claimsieve.functions.text import rupiah_text
from claimsieve.operators.lookup import matching
from claimsieve.operators.numbering import (
    materialize_with_row_numbers,
    block_row_offset,
)
from claimsieve.reports.selection import expand_by_saved_filter
from claimsieve.sources.workspace import materialize

# Claim columns shown in the worklist.
LISTED_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "employer_id",
    "diagnosis_category",
    "claim_amount",
    "visit_date",
)
WORKLIST_COLUMNS = (*LISTED_COLUMNS, "flag_reasons")

# Row numbers are assigned per page: a filter's matches within a block of this many flagged claims.
_PAGE_CLAIMS = 2**14


def worklist_sort_order() -> list[Column]:
    """The worklist's order: amount descending, missing amounts last, ties by claim id."""
    return [finite_or_null("claim_amount").desc_nulls_last(), asc("claim_id")]


def flagged_claims(scored: DataFrame) -> DataFrame:
    """Return the flagged claims with the worklist columns, unordered."""
    return scored.filter("is_flagged").select(*WORKLIST_COLUMNS)


def flagged_worklist(scored: DataFrame) -> DataFrame:
    """Return every flagged claim with its flag reasons and its `position` in the worklist."""
    numbered = materialize_with_row_numbers(
        flagged_claims(scored), *worklist_sort_order()
    )
    return numbered.select("position", *WORKLIST_COLUMNS)


def filtered_worklists(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Build a worklist per saved filter, numbered from 1, with a formatted amount column.

    Rows are sorted by filter and position. Each claim is ranked once, however many filters match
    it, so the expanded rows are shuffled only for the final sort.
    """
    ranked = materialize(flagged_worklist(scored).withColumnRenamed("position", "rank"))
    page_key = struct("filter_id", floor(col("rank") / _PAGE_CLAIMS).alias("number"))
    expanded = expand_by_saved_filter(
        ranked.withColumn("is_flagged", lit(True)), saved_filters
    )
    page_sizes = expanded.groupBy(page_key.alias("page")).count()
    row_offset = block_row_offset("count", "page.number", ["page.filter_id"]).alias(
        "earlier"
    )
    page_offsets = materialize(page_sizes.select("page", row_offset))
    page_row_number = row_number().over(
        Window.partitionBy("filter_id", "earlier").orderBy("rank")
    )
    position = (col("earlier") + page_row_number).alias("position")
    amount_text = rupiah_text(finite_or_null("claim_amount")).alias("amount_text")
    return (
        matching(expanded.withColumn("page", page_key), page_offsets, "page")
        .repartitionByRange("filter_id", "earlier")
        .sortWithinPartitions("filter_id", "earlier", "rank")
        .select("filter_id", position, *WORKLIST_COLUMNS)
        .select("*", amount_text)
    )
