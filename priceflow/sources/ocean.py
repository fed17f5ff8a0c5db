"""Decoder for plain-text responses with a zone's seasonal ocean temperature anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import all_fields_non_null, named_struct
from priceflow.functions.parsing import read_year
from priceflow.sources.responses import MALFORMED, validate

# The three-month seasons centred on January through December.
SEASONS = "DJF JFM FMA MAM AMJ MJJ JJA JAS ASO SON OND NDJ".split()
HEADER = "SEAS YR ANOM"

MIN_MONTHS = 900
MAX_ANOMALY = 4


def decode_seasonal_index(responses: DataFrame) -> DataFrame:
    """Decode lines of season, year and anomaly, which must form a contiguous monthly series."""

    def parse_line(tokens: Column) -> Column:
        season = F.get(tokens, 0)
        month = F.array_position(F.lit(SEASONS), season).cast("int")
        return named_struct(
            ref_month=F.when(
                month > 0, F.make_date(read_year(F.get(tokens, 1)), month, F.lit(1))
            ),
            season=season,
            anomaly=F.when(
                F.size(tokens) == 3, F.get(tokens, 2).try_cast("decimal(5,2)")
            ),
        )

    tokenized_lines = F.transform(
        F.split("body", r"\R"),
        lambda line: F.regexp_extract_all(line, F.lit(r"(?U)\S+"), 0),
    )
    parsed_df = responses.withColumn(
        "lines", F.filter(tokenized_lines, lambda tokens: F.size(tokens) > 0)
    ).withColumn(
        "records", F.transform(F.slice("lines", 2, F.size("lines")), parse_line)
    )
    implied_start_months = F.transform(
        "records.ref_month", lambda month, index: F.add_months(month, -index)
    )
    has_header = F.array_join(F.get("lines", 0), " ").rlike(f"(?i)^{HEADER}$")
    rejection_rules = {
        MALFORMED: ~(
            has_header & all_fields_non_null("records", "ref_month", "anomaly")
        ),
        "too_short": F.size("records") < MIN_MONTHS,
        "broken_series": F.size(F.array_distinct(implied_start_months)) > 1,
        "implausible_anomaly": F.exists(
            "records.anomaly", lambda anomaly: F.abs(anomaly) > MAX_ANOMALY
        ),
    }
    return validate(parsed_df, rejection_rules, ocean_zone=F.col("subject"))
