"""Average fares with iterative sigma clipping, which removes outliers until none remain.

Clipping runs on counts per distinct price, using exact integer arithmetic. Each pass streams a
series in price order and buffers only its two tails and running sums. That is enough for every
iteration whose bounds fall within the tails. If a bound falls beyond them, another pass continues
on the remaining prices.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.functions.money import to_cents
from fareloom.models.kernels import clip_series
from fareloom.operators.distribution import count_prices
from fareloom.sources.folders import create_scratch_folder, stage
from fareloom.sources.schemas import DOUBLE, INT, LONG, SERIES, SERIES_KEY, build_schema

# Maximum number of distinct prices buffered in memory for one series.
MAX_PRICES_PER_TASK = 200_000

_RESULT_SCHEMA = build_schema(
    SERIES_KEY, n_prices=LONG, n_kept=LONG, n_rounds=INT, avg_price=DOUBLE
)
# A series that has not converged has a null mean and carries its remaining price range in cents.
_PASS_SCHEMA = build_schema(_RESULT_SCHEMA, low=DOUBLE, high=DOUBLE)


def clipped_route_average(fares: DataFrame, sigmas: int = 3) -> DataFrame:
    """Return the mean price per series after clipping at ``sigmas`` standard deviations."""
    histogram_df = count_prices(fares, SERIES).select(
        *SERIES, to_cents("price_total").alias("cents"), "n"
    )
    clip_partition = partial(
        clip_series,
        keys=SERIES,
        sigmas=sigmas,
        n_at_each_end=MAX_PRICES_PER_TASK // 2,
        schema=to_arrow_schema(_PASS_SCHEMA),
    )
    folder = create_scratch_folder(fares.sparkSession)
    remaining_df = histogram_df
    pass_results = []
    while True:
        sorted_df = remaining_df.repartition(*SERIES).sortWithinPartitions(
            *SERIES, "cents"
        )
        pass_results.append(
            stage(sorted_df.mapInArrow(clip_partition, _PASS_SCHEMA), folder)
        )
        unconverged_df = (
            pass_results[-1].where(isnull("avg_price")).select(*SERIES, "low", "high")
        )
        if unconverged_df.isEmpty():
            break
        remaining_df = histogram_df.join(unconverged_df, list(SERIES))
        remaining_df = remaining_df.where(col("cents").between(col("low"), col("high")))
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(*SERIES)
        .agg(
            F.max("n_prices"),
            F.max("n_kept"),
            F.sum("n_rounds").cast("int"),
            F.max("avg_price"),
        )
        .toDF(*_RESULT_SCHEMA.names)
    )
