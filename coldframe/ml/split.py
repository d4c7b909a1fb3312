"""Reproducible random splits. Rows are assigned by a seeded hash of their key, independent of input order."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.domain import LABEL, SEED
from coldframe.ml.dataset import ROW_KEY, class_distribution
from coldframe.operators.sequences import SLICE, with_running_totals
from coldframe.session import get_shuffle_partitions

TEST_FRACTION = 0.25


class UnusableDatasetError(ValueError):
    pass


def random_split_key(seed: int = SEED) -> Column:
    """Return a seeded hash of the row key, used as a deterministic random number."""
    return F.xxhash64(F.lit(seed), *ROW_KEY)


def fold_number(n_folds: int, seed: int = SEED) -> Column:
    return F.pmod(random_split_key(seed), F.lit(n_folds))


def count_rows_per_class(dataset: DataFrame) -> dict[int, int]:
    """Return the row count per label. Raise ``UnusableDatasetError`` if the dataset is empty or has only one class."""
    class_counts = dict(class_distribution(dataset).collect())
    if not class_counts:
        raise UnusableDatasetError(
            "the dataset is empty: no aligned row has all six channels"
        )
    if len(class_counts) == 1:
        raise UnusableDatasetError(
            f"the dataset has only one class ({next(iter(class_counts))}); a classifier needs two"
        )
    return class_counts


def allocate_test_counts(
    class_counts: Mapping[int, int], test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows proportionally across classes by the largest remainder method."""
    total = sum(class_counts.values())
    n_test = math.ceil(total * test_fraction)
    test_counts = {
        label: count * n_test // total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts, key=lambda label: (-(class_counts[label] * n_test % total), label)
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    dataset: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test', stratified by label.

    Each class gets exactly its allocated number of test rows, those with the lowest split keys. Each class is ranked in
    slices defined by the leading bits of the key. The dataset is scanned three times, so pass a materialized table.
    """
    class_counts, stratum = count_rows_per_class(dataset), F.col(LABEL)
    if min(class_counts.values()) < 2:
        warnings.warn(
            f"a class has a single row ({class_counts}), so the split is not stratified",
            stacklevel=2,
        )
        class_counts, stratum = {0: sum(class_counts.values())}, F.lit(0)

    slice_bits = (8 * get_shuffle_partitions(dataset.sparkSession)).bit_length()
    sliced = dataset.withColumns(
        {
            "_stratum": stratum,
            SLICE: F.shiftright(random_split_key(seed), 64 - slice_bits),
        }
    )
    ranked = with_running_totals(
        sliced, ["_stratum"], [random_split_key(seed), *ROW_KEY], {"_rank": F.lit(1)}
    )
    test_count = F.coalesce(
        *[
            F.when(F.col("_stratum") == key, count)
            for key, count in allocate_test_counts(class_counts, test_fraction).items()
        ]
    )
    return ranked.select(
        *dataset.columns,
        F.when(F.col("_rank") <= test_count, "test").otherwise("train").alias("split"),
    )
