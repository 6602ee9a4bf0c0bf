import pytest
from pyspark.sql import Row

from lakeledger.functions.identity import age_from_birth_year, id_birth_year
from lakeledger.functions.phone import mask_phone_digits, normalize_phone
from lakeledger.plans import privacy
from tests.oracle import assert_same

CASES = [
    (privacy.run_deidentify_customers, privacy.DEIDENTIFY_CUSTOMERS_SQL),
    (privacy.run_deidentify_personal_info, privacy.DEIDENTIFY_PERSONAL_INFO_SQL),
    (privacy.run_normalize_contact_phone, privacy.NORMALIZE_CONTACT_PHONE_SQL),
    (privacy.run_contact_customer_match, privacy.CONTACT_CUSTOMER_MATCH_SQL),
    (privacy.run_loan_applicant_age, privacy.LOAN_APPLICANT_AGE_SQL),
    (privacy.run_shared_identifiers, privacy.SHARED_IDENTIFIERS_SQL),
    (privacy.run_deidentify_tables, privacy.DEIDENTIFY_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_mask_examples(spark):
    # Made-up phone numbers and amounts for the test.
    texts = ["081234567890", "6281234567", "081288881234", "a 621234 b 1800000", "8123", None, "x８1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(mask_phone_digits("t")).collect()]
    assert got == ["08xxxx567890", "628xxxx567", "08128888xxxx", "a 62xxxx b 18xxxx0", "8123", None,
                   "x８1234567"]


def test_normalize_examples(spark):
    # Made-up phone numbers for the test.
    phones = ["+62 812-345", "812345", "0812 345", "+62 0812", "(021) 555", "n/a", None, "０812345"]
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    got = [r[0] for r in df.select(normalize_phone("p")).collect()]
    assert got == ["0812345", "0812345", "0812345", "00812", "021555", "", None, "0812345"]
    again = [r[0] for r in df.select(normalize_phone(normalize_phone("p"))).collect()]
    assert again == got


def test_birth_year_and_age(spark):
    # Made-up national id numbers for the test.
    ids = ["0000000101900001", "0000000101050001", "0000000101380001", "0000000101370001",
           "0000000101XX0001", "12345678901", None, " 000000101900001", "0000000101 90001"]
    df = spark.createDataFrame([(i,) for i in ids], "c string")
    yy = id_birth_year("c")
    got = [tuple(r) for r in df.select(yy, age_from_birth_year(yy, 2020)).collect()]
    assert got == [(90, 30), (5, 15), (38, 82), (37, -17), (None, None), (None, None), (None, None),
                   (90, 30), (None, None)]


def test_contacts_match_only_normalized_to_raw(spark):
    # Made-up phone numbers for the test.
    contacts = spark.createDataFrame(
        [Row(id=1, customer_id=9, mobile="+62 812345"), Row(id=2, customer_id=9, mobile="0812345"),
         Row(id=3, customer_id=9, mobile=None)])
    customers = spark.createDataFrame([Row(id=10, mobile="0812345"), Row(id=11, mobile="0812345"),
                                       Row(id=12, mobile="62812345")])
    got = sorted(tuple(r) for r in privacy.contact_customer_match(contacts, customers).collect())
    assert got == [(1, 9, 10), (1, 9, 11), (2, 9, 10), (2, 9, 11)]


def test_export_fails_on_denied_column(spark, tmp_path):
    df = spark.createDataFrame([Row(id=1, secret="x")])
    rules = {"t": privacy.ExportRule(lambda t: t["t"], ("secret",))}
    with pytest.raises(RuntimeError):
        privacy.deidentify_tables(spark, {"t": df}, rules, str(tmp_path))


TIMES = {"etldate", "create_time", "update_time", "last_login_time"}
INTEGERS = {"id", "customer_id", "loan_id", "loan_app_id", "inviter_id", "year", "data_type", "client_id",
            "retry_times", "children_number"}


def _type_of(column: str) -> str:
    if column in TIMES:
        return "timestamp"
    if column in INTEGERS:
        return "bigint"
    return "double" if column == "amount" else "string"


def test_full_guest_policy_on_small_tables(spark, tmp_path):
    """Each of the 24 rules over a tiny made-up table; denied columns never reach a copy."""
    from datetime import datetime

    base = {"id": 1, "etldate": datetime(2024, 1, 1)}
    extra = {
        # Made-up task, personal and deposit rows for the test.
        "thirdparty": [dict(thirdparty_id="tp", update_time=None, retry_times=0, create_time=None,
                            response="call 081234567890", channel="c", id=1, customer_id=2, loan_id=3, status="s",
                            client_id=0, etldate=None),
                       dict(thirdparty_id="tp2", update_time=None, retry_times=0, create_time=None,
                            response="x", channel="c", id=2, customer_id=2, loan_id=3, status="s", client_id=1,
                            etldate=None)],
        "t_customer": [dict(base, create_time=None, last_login_time=None, inviter_id=None, mobile="0812",
                            imei="i", password="p", year=2024, month="01", day="01")],
        "t_personal_info": [dict(base, **{c: None for c in privacy.PERSONAL_INFO_COLUMNS if c != "id"},
                                 credential_no="0000000101900001")],
        "t_lpay_deposit": [dict(base, name="n", deposit_method="m", deposit_channel="c", out_deposit_no="o",
                                payment_code="p", amount=1.0)],
        "t_thirdparty_data": [dict(base, data_type=d) for d in (5, 8, 10, 11, None)],
        "t_contact": [dict(base, **{c: None for c in privacy.CONTACT_COLUMNS if c != "id"})],
        "t_login_log": [dict(base, mobile="0812")],
        "t_auto_review_loan": [dict(base, name="n")],
        "t_loan_app": [dict(base, credential_no="c")],
        "t_record_personal_info": [dict(base, credential_no="c")],
    }
    rules = privacy.guest_export_rules()
    assert len(rules) == 24
    tables = {}
    for name in rules:
        rows = extra.get(name, [dict(base, note="x")])
        cols = list(rows[0])
        schema = ", ".join(f"{c} {_type_of(c)}" for c in cols)
        tables[name] = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    report = {r.table_name: r for r in privacy.deidentify_tables(spark, tables, rules, str(tmp_path)).collect()}
    assert len(report) == 24
    assert report["thirdparty"].rows_written == 1 and report["t_thirdparty_data"].rows_written == 3
    task = spark.read.orc(str(tmp_path / "thirdparty")).collect()[0]
    assert task.response == "call 08xxxx567890" and "client_id" not in task.asDict()
    for name, rule in rules.items():
        assert not set(rule.denied) & set(spark.read.orc(str(tmp_path / name)).columns), name
