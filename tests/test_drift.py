import math
import random

from stayfold.features.drift import _unpivot_and_round


def test_fast_rounding_matches_decimal_rounding(spark):
    rng = random.Random(0)
    numbers = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 12) for _ in range(5000)]
    midpoints = [
        (rng.randint(-(10**n), 10**n) + 0.5) / 1e6
        for n in range(13)
        for _ in range(100)
    ]
    numbers += [
        math.nextafter(mid, target)
        for mid in midpoints
        for target in (0, mid, math.inf)
    ]
    numbers += [None, math.nan, math.inf, -math.inf, -0.0, 1e305]
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    rounded_df = _unpivot_and_round(df, ["number"], ["number"])
    assert rounded_df.filter("value <=> round(number, 6)").count() == len(numbers)
