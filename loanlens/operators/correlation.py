"""Single-pass computation of a pairwise correlation matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of intermediate tasks that merge per-partition moments before the final merge.
_MERGE_TASKS = 16


def correlation_matrix(
    df: DataFrame, column: str, n_variables: int
) -> tuple[int, np.ndarray]:
    """The number of rows and Pearson's matrix for a column of ``size`` finite doubles per row.

    Entries of a constant variable are NaN. Each task reduces its rows to a count, means and centred
    cross products, which merge without the cancellation that raw sums of squares suffer from.
    A variable is counted in units of a power of two near its greatest magnitude, so that no square
    overflows.
    """

    def rescale(moments, exponents):
        n, current_exponents, mean, products = moments
        scales = np.ldexp(1.0, current_exponents - exponents)
        return n, mean * scales, products * scales[:, None] * scales[None, :]

    def merge_moments(left, right):
        exponents = np.maximum(left[1], right[1])
        n_left, mean_left, products_left = rescale(left, exponents)
        n_right, mean_right, products_right = rescale(right, exponents)
        n = n_left + n_right
        delta = mean_right - mean_left
        products = (
            products_left
            + products_right
            + np.outer(delta, delta) * (n_left / n * n_right)
        )
        return n, exponents, mean_left + delta * (n_right / n), products

    def compute_moments(batch):
        values = batch.column(0).flatten().to_numpy().reshape(-1, n_variables)
        _, exponents = np.frexp(np.abs(values).max(axis=0))
        values = np.ldexp(values, -exponents)
        # Subtract the first row so that constant variables are exactly zero.
        offsets = values - values[0]
        mean = offsets.mean(axis=0)
        centred = offsets - mean
        yield len(values), exponents, values[0] + mean, centred.T @ centred

    def deserialise_moments(batch):
        for n, exponents, mean, products in zip(*batch.to_pydict().values()):
            yield n, np.array(exponents, np.int32), np.array(mean), np.reshape(
                products, (n_variables, -1)
            )

    def make_aggregator(get_moments):
        def aggregate_batches(batches):
            acc = None
            for moments in (
                moments
                for batch in batches
                if len(batch)
                for moments in get_moments(batch)
            ):
                acc = moments if acc is None else merge_moments(acc, moments)
            if acc is not None:
                n, exponents, mean, products = acc
                columns = [[n], [exponents], [mean], [products.ravel()]]
                yield pa.record_batch(
                    columns, names=["n", "exponents", "mean", "products"]
                )

        return aggregate_batches

    schema = (
        "n bigint, exponents array<int>, mean array<double>, products array<double>"
    )
    moments_df = df.select(column).mapInArrow(make_aggregator(compute_moments), schema)
    merged_df = moments_df.repartition(_MERGE_TASKS).mapInArrow(
        make_aggregator(deserialise_moments), schema
    )
    final_batch = next(
        make_aggregator(deserialise_moments)(merged_df.toArrow().to_batches()), None
    )
    if final_batch is None:
        return 0, np.full((n_variables, n_variables), np.nan)
    ((n, _, _, products),) = deserialise_moments(final_batch)
    norms = np.sqrt(np.diag(products))
    norms[norms == 0] = np.nan
    return n, np.clip(products / norms[:, None] / norms[None, :], -1, 1)
