"""Small synthetic labelled datasets for tests."""

from riskglass.operators.records import with_split
from riskglass.sources.book import PREDICTORS_BY_NAME

FEW_PREDICTORS = [PREDICTORS_BY_NAME["limit_bal"], PREDICTORS_BY_NAME["pay_0"]]


def make_labelled_accounts(spark, n_rows: int):
    """Generate accounts whose risk increases with payment status and decreases with credit limit."""
    accounts_df = spark.range(0, n_rows, numPartitions=2).selectExpr(
        "id",
        "if(id % 17 = 0, NULL, double(pmod(xxhash64(id, 1), 1000))) AS limit_bal",
        "int(nullif(pmod(xxhash64(id, 2), 5), 4)) AS pay_0",
        "int(pmod(xxhash64(id, 3), 2000) + nvl(limit_bal, 0) < 900 + 300 * nvl(pay_0, 1)) AS label",
    )
    return with_split(accounts_df)
