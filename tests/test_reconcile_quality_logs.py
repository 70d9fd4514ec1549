"""Hand-built replication tasks, catalogs, taxpayer numbers and message lines."""

import datetime as dt
import decimal

import pytest

from tidewater.plans import quality
from tidewater.sources.tables import impose_schema, query_typed

SUBS = ("task_id long, master string, db string, schema_name string, obj string, targets string, "
        "target_type int, deleted int")
GROUPS = "group_id string, targets string, deleted int"
STATUS = "target string, ok boolean, checked_at timestamp_ntz"
INV = "server string, db string, schema_name string, obj string, obj_type string, modify_date timestamp_ntz"
OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


# Made-up taxpayer numbers for the test: the valid ones were built by computing their
# check digits, so they belong to nobody.
@pytest.mark.parametrize("raw, tax_id, status", [
    (None, None, "missing"),
    ("2468135796", "2468135796", "valid"),
    ("2468135796   ", "2468135796", "valid"),
    ("246813579072", "246813579072", "valid"),
    ("0000000000", "0000000000", "valid"),
    ("2468135797", None, "bad_checksum"),
    ("123", None, "bad_length"),
    (" 2468135796", None, "non_digit"),
    ("246813579O", None, "non_digit"),
    ("246813579\n", None, "non_digit"),
    ("٢٤٦٨١٣٥٧٩٦", None, "non_digit"),
])
def test_tax_id_rules(spark, raw, tax_id, status):
    df = spark.createDataFrame([(1, raw)], "taxpayer_id long, raw_tin string")
    row = quality.validate_tax_ids(df).collect()[0]
    assert (row["tax_id"], row["status"]) == (tax_id, status)


def test_lost_leading_zero_is_repaired(spark):
    stem = "012345678"
    check = sum(int(d) * w for d, w in zip(stem, quality.WEIGHTS_10)) % 11 % 10
    full = stem + str(check)
    df = spark.createDataFrame([(1, full[1:])], "taxpayer_id long, raw_tin string")
    row = quality.validate_tax_ids(df).collect()[0]
    assert (row["tax_id"], row["status"]) == (full, "repaired")
    again = quality.validate_tax_ids(spark.createDataFrame([(1, row["tax_id"])], "taxpayer_id long, raw_tin string"))
    assert again.collect()[0]["tax_id"] == full


def test_table_argument_schema_is_checked(spark):
    ok = spark.createDataFrame([(i,) for i in range(6)], "id int")
    assert quality.count_id_table(ok).collect()[0]["cnt"] == 6
    with pytest.raises(TypeError):
        quality.count_id_table(spark.createDataFrame([(1,)], "id long"))


def test_declared_result_set_is_imposed_by_position(spark):
    src = spark.createDataFrame([(7, "abc", 1.006), (8, "", None), (None, None, 12.5)],
                                "a long, b string, c double")
    got = query_typed(spark, "SELECT b, a, c FROM {t}", "name VARCHAR(3), code INT, qty DECIMAL(10,2)", t=src)
    assert got.columns == ["name", "code", "qty"]
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["string", "int", "decimal(10,2)"]
    rows = sorted(got.collect(), key=lambda r: (r["code"] is None, r["code"]))
    assert [tuple(r) for r in rows] == [("abc", 7, decimal.Decimal("1.01")), ("", 8, None),
                                        (None, None, decimal.Decimal("12.50"))]


def test_declared_result_set_rejects_misfits(spark):
    src = spark.createDataFrame([("abcd", 1)], "b string, a long")
    with pytest.raises(ValueError):
        impose_schema(src, "only INT")
    with pytest.raises(Exception, match="longer than 3"):
        impose_schema(src, "name VARCHAR(3), code INT").collect()
    big = spark.createDataFrame([(10 ** 12,)], "a long")
    with pytest.raises(Exception):
        impose_schema(big, "code INT").collect()


LINES = "run long, line_no long, line string"
