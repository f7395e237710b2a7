"""Edge case tests for the volume anomaly and spelling variant checks."""

from datetime import date, timedelta

from salestrata.quality.deliveries import detect_volume_anomalies
from salestrata.quality.profile import find_spelling_variants
from tests.helpers import assert_same_rows, make_df


def test_outlier_date_adds_bounded_number_of_zero_volume_days(spark):
    days = [date(2019, 1, 1) + timedelta(days=n) for n in range(100)] + [
        date(2918, 1, 1)
    ]
    alerts_df = detect_volume_anomalies(
        make_df(spark, "order_date date", [(day,) for day in days])
    )
    assert alerts_df.count() == 100 + 8 * 7 + 1


def test_spelling_frequency_tie_prefers_unpadded_variant(spark):
    variants_df = find_spelling_variants(
        make_df(spark, "city string", [("oslo ",), ("Oslo",)]), ["city"]
    )
    assert_same_rows(
        variants_df.select("spelling", "usual_spelling"), [("oslo ", "Oslo")]
    )
