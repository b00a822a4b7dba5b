"""Validation, deduplication and normalization of the five operational tables.

Each table has one ``CleaningRule``. The same rule produces both the clean and the rejected rows,
so their counts always add up to the raw row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_aware_join
from ordermart.schemas import ORDER_PAYMENTS, SOURCE_KEYS
from ordermart.sources.scratch import materialize

PRODUCT_SIZES = [
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

# Maximum size of the broadcast Bloom filter of duplicate keys, in 64-bit words.
_FILTER_WORDS = 2**19


def dedupe_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the smallest row per key, comparing non-key columns in schema order, nulls first.

    The result is independent of row order, and partial aggregation drops duplicates before the
    shuffle.
    """
    non_key_columns = [name for name in rows.columns if name not in key]
    if not non_key_columns:
        return rows.distinct()
    deduped = rows.groupBy(*key).agg(
        F.expr(f"min(struct({', '.join(non_key_columns)})) AS _kept")
    )
    return deduped.selectExpr(
        *(name if name in key else f"_kept.{name}" for name in rows.columns)
    )


def dedupe_stored(
    rows: DataFrame,
    key: Sequence[str],
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Deduplicate a stored table like ``dedupe_by_key``, with three scans but minimal shuffling.

    Key hashes that occur more than once go into a Bloom filter of bounded size. Rows that miss the
    filter are unique and skip the shuffle. The rest are deduplicated by their actual keys, so hash
    collisions or a saturated filter affect only performance. ``store`` materializes the filter.
    """
    key_hash = F.xxhash64(*key).alias("_hash")
    word_index = F.expr(f"(_hash >> 12) & {_FILTER_WORDS - 1} AS _word")
    bitmask_sql = (
        "shiftleft(1L, INT(_hash & 63)) | shiftleft(1L, INT((_hash >> 6) & 63))"
    )
    duplicate_hashes = rows.groupBy(key_hash).count().filter("count > 1")
    bloom_filter = store(
        duplicate_hashes.groupBy(word_index).agg(
            F.expr(f"bit_or({bitmask_sql}) AS _set")
        ),
        "repeats",
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    is_unique = F.expr(f"(({bitmask_sql}) & ~coalesce(_set, 0L)) <> 0")
    possible_duplicates = probed.filter(~is_unique).select(rows.columns)
    return (
        probed.filter(is_unique)
        .select(rows.columns)
        .union(dedupe_by_key(possible_duplicates, key))
    )


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning steps for one table, applied in field order.

    Rejection rules map a reason to an SQL predicate that is never null; the first match applies.
    """

    reject_first: Mapping[str, str]
    key: Sequence[str] = ()
    duplicate_reason: str = "duplicate_key"
    reject_kept: Mapping[str, str] = field(default_factory=dict)
    tidy: Mapping[str, str] = field(default_factory=dict)

    def valid(self, raw: DataFrame) -> DataFrame:
        """Return the rows that pass validation before deduplication. Supports streaming input."""
        return _drop_rejected_rows(raw, self.reject_first)

    def clean(self, raw: DataFrame, stored: bool = False) -> DataFrame:
        """Return the clean rows. For a ``stored`` table, only possible duplicates are shuffled.

        Trailing columns that no rejection rule reads may be omitted from ``raw``. They only break
        ties between rows that match on all earlier columns, so those columns are unaffected.
        """
        df = self.valid(raw)
        if self.key:
            df = (dedupe_stored if stored else dedupe_by_key)(df, self.key)
        df = _drop_rejected_rows(df, self.reject_kept)
        normalized_columns = {
            name: F.expr(self.tidy[name]) for name in raw.columns if name in self.tidy
        }
        return df.withColumns(normalized_columns) if normalized_columns else df

    def rejected(self, raw: DataFrame, row_id_column: str) -> DataFrame:
        """Return every row that ``clean`` removes, unchanged, with its rejection ``reason``.

        ``row_id_column`` must distinguish exact duplicates and be stable across scans. Only
        duplicate keys are joined back, so most of the table is never regrouped.
        """
        columns = [name for name in raw.columns if name != row_id_column]
        ordering_sql = ", ".join(
            [*(name for name in columns if name not in self.key), row_id_column]
        )
        keyed = raw.withColumn("_key", F.struct(*(self.key or [row_id_column])))
        duplicate_keys = (
            self.valid(keyed)
            .groupBy("_key")
            .agg(
                F.expr(f"min(struct({ordering_sql})).{row_id_column} AS _kept"),
                F.expr("count(*) AS _rows"),
            )
            .filter("_rows > 1")
        )
        rejection_rules = {
            **self.reject_first,
            self.duplicate_reason: f"{row_id_column} <> _kept",
            **self.reject_kept,
        }
        when_clauses = " ".join(
            f"WHEN {predicate} THEN '{reason}'"
            for reason, predicate in rejection_rules.items()
        )
        return (
            skew_aware_join(keyed, duplicate_keys, "_key", "left")
            .selectExpr(*columns, f"CASE {when_clauses} END AS reason")
            .filter("reason IS NOT NULL")
        )


def _drop_rejected_rows(
    rows: DataFrame, rejection_rules: Mapping[str, str]
) -> DataFrame:
    if not rejection_rules:
        return rows
    return rows.filter(
        " AND ".join(f"NOT ({predicate})" for predicate in rejection_rules.values())
    )


CUSTOMERS = CleaningRule(
    reject_first={"null_id": "customer_id IS NULL"},
    key=SOURCE_KEYS["customers"],
    tidy={
        "customer_city": "trim(lower(customer_city))",
        "customer_state": "trim(upper(customer_state))",
    },
)
PRODUCTS = CleaningRule(
    reject_first={"null_id": "product_id IS NULL"},
    key=SOURCE_KEYS["products"],
    tidy={
        "product_category_name": "coalesce(trim(lower(product_category_name)), 'unknown')",
        **{size: f"IF({size} > 0, {size}, NULL)" for size in PRODUCT_SIZES},
    },
)
ORDERS = CleaningRule(
    reject_first={"null_id": "order_id IS NULL"},
    key=SOURCE_KEYS["orders"],
    reject_kept={
        "null_customer": "customer_id IS NULL",
        "null_purchase_time": "order_purchase_timestamp IS NULL",
    },
)
ORDER_ITEMS = CleaningRule(
    reject_first={
        "null_id": "order_id IS NULL",
        "null_product": "product_id IS NULL",
        "bad_price": "price IS NULL OR price <= 0",
    },
    key=SOURCE_KEYS["order_items"],
)
PAYMENTS = CleaningRule(
    reject_first={
        "null_id": "order_id IS NULL",
        "bad_value": "payment_value IS NULL OR payment_value < 0",
    }
)
DISTINCT_PAYMENTS = replace(
    PAYMENTS, key=ORDER_PAYMENTS.names, duplicate_reason="duplicate_row"
)

# The clean zone keeps duplicate payments; spend and revenue use DISTINCT_PAYMENTS instead.
CLEAN_ZONE_RULES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": PAYMENTS,
}
ANALYSIS_RULES = {**CLEAN_ZONE_RULES, "order_payments": DISTINCT_PAYMENTS}
