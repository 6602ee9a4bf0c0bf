"""Guest copies of warehouse tables under per-table privacy rules.

Hashes are unsalted SHA-256 by default: a pseudonym that anyone holding the
clear value can recompute, not anonymization.  Names, addresses, emails and
contact id numbers pass through where the rules keep them.  Pass a secret
``salt`` to the hashing rules to prevent dictionary reversal of phones.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lakeledger.functions.identity import age_from_birth_year, id_birth_year, pseudonymize
from lakeledger.functions.phone import digits_only, mask_phone_digits, normalize_phone
from lakeledger.operators.joins import left_join_nonnull
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources import storage
from lakeledger.sources.tables import Tables, run_folder

CHANGE_TIME = "etldate"

PERSONAL_INFO_COLUMNS = (
    "id", "customer_id", "loan_app_id", "gender", "credential_type", "province", "city", "district", "area",
    "address", "last_education", "marital_status", "children_number", "residence_duration", "facebook_id",
    "car_number", "house_number", "ethnic", "religion", "nationality", "ktp_gender", "ktp_province", "ktp_city",
    "ktp_district", "ktp_date_of_birth", "ktp_analyze_status", "status", "create_time", "update_time", "email")

CONTACT_COLUMNS = ("id", "customer_id", "loan_app_id", "name", "mobile", "relation", "credential_no",
                   "credential_type", "address", "company_name", "job_title", "create_time", "update_time",
                   "comment", "mobile_status")

TASK_COLUMNS = ("thirdparty_id", "update_time", "retry_times", "create_time", "response", "channel", "id",
                "customer_id", "loan_id", "status")


def deidentify_customers(customers: DataFrame, salt: str | None = None) -> DataFrame:
    """Customers with the raw stored phone hashed (formatting changes the hash)
    and the device id, password hash and change time removed."""
    return (customers.withColumn("mobile", pseudonymize("mobile", salt))
            .drop("imei", "password", CHANGE_TIME))


def deidentify_contacts(contacts: DataFrame, customers: DataFrame, salt: str | None = None) -> DataFrame:
    """Contacts with the normalized phone hashed and the customer owning that phone attached.

    The normalized contact phone is matched against the raw customer phone;
    one row per matching customer, or one with NULL ``contact_customer_id``.
    The join is a left equi-join on the phone text: contacts without a phone
    skip the shuffle, and adaptive execution splits a phone shared by very
    many contacts (junk values normalize to '').
    """
    owners = customers.select(F.col("mobile").alias("_owner_mobile"), F.col("id").alias("contact_customer_id"))
    c = contacts.select(*CONTACT_COLUMNS).withColumn("_normalized", normalize_phone("mobile"))
    joined = left_join_nonnull(c, owners, "_normalized", "_owner_mobile")
    return joined.select(*[pseudonymize("_normalized", salt).alias("mobile") if n == "mobile" else F.col(n)
                           for n in CONTACT_COLUMNS], "contact_customer_id")


def deidentify_personal_info(info: DataFrame, as_of_year: int) -> DataFrame:
    """Personal data with the national id number replaced by birth year and age."""
    yy = id_birth_year("credential_no")
    return info.select(*PERSONAL_INFO_COLUMNS, yy.alias("birth_year"),
                       age_from_birth_year(yy, as_of_year).alias("age"))


def deidentify_tasks(tasks: DataFrame, client_id: int = 0) -> DataFrame:
    """One client's third-party call tasks with phone-like digit runs masked in the response."""
    return (tasks.where(F.col("client_id") == client_id)
            .select(*[mask_phone_digits("response").alias("response") if n == "response" else F.col(n)
                      for n in TASK_COLUMNS]))


def drop_columns(*names: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.drop(*names, CHANGE_TIME)


def keep_categories(column: str, values: tuple) -> Callable[[DataFrame], DataFrame]:
    """Rows of allowed categories only; NULL is dropped."""
    return lambda df: df.where(F.col(column).isin(*values)).drop(CHANGE_TIME)


@dataclass(frozen=True)
class ExportRule:
    """How one table is copied: a transform over the available tables, and
    the columns that must never reach the copy in clear."""

    build: Callable[[Tables | dict], DataFrame]
    denied: tuple[str, ...] = field(default=())


def default_rules(schedule: Schedule = DEFAULT, salt: str | None = None) -> dict[str, ExportRule]:
    """The guest export policy of the lending warehouse's core tables."""
    plain = lambda name: ExportRule(lambda t: t[name].drop(CHANGE_TIME), (CHANGE_TIME,))
    return {
        "t_customer": ExportRule(lambda t: deidentify_customers(t["t_customer"], salt),
                                 ("imei", "password", CHANGE_TIME)),
        "t_customer_install_info": plain("t_customer_install_info"),
        "t_loan_app": ExportRule(lambda t: drop_columns("credential_no")(t["t_loan_app"]),
                                 ("credential_no", CHANGE_TIME)),
        "t_loan_app_status_log": plain("t_loan_app_status_log"),
        "t_lpay": plain("t_lpay"),
        "t_record_personal_info": ExportRule(lambda t: drop_columns("credential_no")(t["t_record_personal_info"]),
                                             ("credential_no", CHANGE_TIME)),
        "t_contact": ExportRule(lambda t: deidentify_contacts(t["t_contact"], t["t_customer"], salt),
                                (CHANGE_TIME,)),
    }


# Categories of third-party data that may leave the warehouse.
EXPORTED_DATA_TYPES = (5, 8, 10)
# Tables copied unchanged apart from the change time.
PLAIN_GUEST_TABLES = ("t_loan_app_status_log", "t_lpay", "t_loan_app_review_summary", "t_review_blacklist",
                      "t_review_step_execution", "t_engine_rule_detail", "t_employment", "t_collection_audit",
                      "t_channel_details", "t_loan_tag_rel", "t_loan_log", "t_customer_app",
                      "t_customer_device_info", "t_customer_install_info")


def guest_export_rules(schedule: Schedule = DEFAULT, salt: str | None = None, client_id: int = 0
                       ) -> dict[str, ExportRule]:
    """The complete guest policy of the lending warehouse: 24 tables.

    ``thirdparty`` is the call-task table of one client with masked
    responses; ``t_personal_info`` trades the id number for birth year and
    age; ``t_thirdparty_data`` keeps exportable categories only; the others
    drop the listed columns.  Every copy omits the change time.
    """
    plain = lambda name: ExportRule(lambda t: t[name].drop(CHANGE_TIME), (CHANGE_TIME,))
    dropping = lambda name, *cols: ExportRule(lambda t: drop_columns(*cols)(t[name]), (*cols, CHANGE_TIME))
    rules = {
        "thirdparty": ExportRule(lambda t: deidentify_tasks(t["thirdparty"], client_id), ("client_id", CHANGE_TIME)),
        "t_customer": ExportRule(lambda t: deidentify_customers(t["t_customer"], salt),
                                 ("imei", "password", CHANGE_TIME)),
        "t_loan_app": dropping("t_loan_app", "credential_no"),
        "t_personal_info": ExportRule(lambda t: deidentify_personal_info(t["t_personal_info"], schedule.as_of_year),
                                      ("credential_no", CHANGE_TIME)),
        "t_auto_review_loan": dropping("t_auto_review_loan", "name"),
        "t_lpay_deposit": dropping("t_lpay_deposit", "name", "deposit_method", "deposit_channel", "out_deposit_no",
                                   "payment_code"),
        "t_thirdparty_data": ExportRule(lambda t: keep_categories("data_type", EXPORTED_DATA_TYPES)(
            t["t_thirdparty_data"]), (CHANGE_TIME,)),
        "t_contact": ExportRule(lambda t: deidentify_contacts(t["t_contact"], t["t_customer"], salt), (CHANGE_TIME,)),
        "t_login_log": dropping("t_login_log", "mobile"),
        "t_record_personal_info": dropping("t_record_personal_info", "credential_no"),
    }
    rules.update({name: plain(name) for name in PLAIN_GUEST_TABLES})
    return rules


REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_written", LongType()),
                            StructField("columns_written", IntegerType())])


def guest_copy(name: str, rule: ExportRule, tables: Tables | dict) -> DataFrame:
    """The guest copy of one table; an error if it would hold a denied column."""
    copy = rule.build(tables)
    leaked = sorted(set(rule.denied) & set(copy.columns))
    if leaked:
        raise RuntimeError(f"guest copy of {name} would hold denied columns {leaked}")
    return copy


def deidentify_tables(spark: SparkSession, tables: Tables | dict, rules: dict[str, ExportRule], root: str,
                      fmt: str = storage.DEFAULT_FORMAT, only: tuple[str, ...] | None = None) -> DataFrame:
    """Write one guest copy per rule to ``<root>/<table>`` and report what was written.

    Each copy replaces the previous one.  Its columns are checked before
    anything is written: a denied column among them fails the run and leaves
    the previous copy in place.  Any failure propagates.  ``only`` limits the run
    to the named tables (for a warehouse that holds part of the policy's
    tables); a named table without a rule is an error.
    """
    if only is not None:
        unknown = sorted(set(only) - set(rules))
        if unknown:
            raise ValueError(f"no export rule for {unknown}")
        rules = {n: r for n, r in rules.items() if n in only}
    report = []
    for name, rule in rules.items():
        path = f"{root.rstrip('/')}/{name}"
        copy = guest_copy(name, rule, tables)
        report.append((name, storage.overwrite_counted(copy, path, fmt), len(copy.columns)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_deidentify_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return deidentify_tables(spark, Tables(spark, tables_dir), default_rules(), root or run_folder(spark, "guest"))


def run_deidentify_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deidentify_customers(Tables(spark, tables_dir)["t_customer"])


def run_deidentify_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return deidentify_contacts(t["t_contact"], t["t_customer"])


def run_deidentify_personal_info(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    return deidentify_personal_info(Tables(spark, tables_dir)["t_record_personal_info"], schedule.as_of_year)


def run_mask_phone_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact comments with phone-like digit runs masked."""
    return Tables(spark, tables_dir)["t_contact"].select("id", mask_phone_digits("comment").alias("comment_masked"))


def run_normalize_contact_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Tables(spark, tables_dir)["t_contact"]
    return c.select("id", digits_only("mobile").alias("mobile_digits"),
                    normalize_phone("mobile").alias("mobile_normalized"))


def contact_customer_match(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of a contact and a customer whose raw phone equals the contact's normalized phone."""
    owners = customers.select(F.col("mobile").alias("_owner_mobile"), F.col("id").alias("contact_customer_id"))
    c = contacts.select(F.col("id").alias("contact_id"), "customer_id",
                        normalize_phone("mobile").alias("_normalized"))
    return (c.join(owners, F.col("_normalized") == F.col("_owner_mobile"), "inner")
            .select("contact_id", "customer_id", "contact_customer_id"))


def run_contact_customer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contact_customer_match(t["t_contact"], t["t_customer"])


def run_loan_applicant_age(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """Birth year and age of each loan applicant from the id number on the application."""
    loans = Tables(spark, tables_dir)["t_loan_app"]
    yy = id_birth_year("credential_no")
    return loans.select("id", yy.alias("birth_year"), age_from_birth_year(yy, schedule.as_of_year).alias("age"))


def shared_identifiers(customers: DataFrame, min_customers: int = 2, salt: str | None = None) -> DataFrame:
    """Phones (normalized) and devices held by several customers, reported by hash only.

    One scan produces both identifier kinds; the distinct count aggregates
    map-side on (kind, value, id) first, so a value shared by a very large
    share of customers is combined per task before the shuffle.
    """
    pairs = customers.select("id", F.inline(F.array(
        F.struct(F.lit("mobile").alias("kind"), normalize_phone("mobile").alias("value")),
        F.struct(F.lit("imei").alias("kind"), F.col("imei").alias("value")))))
    return (pairs.where(F.col("value").isNotNull() & (F.col("value") != ""))
            .groupBy("kind", "value").agg(F.count_distinct("id").alias("customers"), F.min("id").alias("first_id"))
            .where(F.col("customers") >= min_customers)
            .select("kind", pseudonymize("value", salt).alias("value_hash"), "customers", "first_id"))


def run_shared_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_identifiers(Tables(spark, tables_dir)["t_customer"])


# --- The same results in plain SQL ---

_NORM = ("CASE WHEN regexp_replace({c}, '[^0-9]', '', 'g') LIKE '62%' "
         "THEN '0' || substring(regexp_replace({c}, '[^0-9]', '', 'g'), 3) "
         "WHEN regexp_replace({c}, '[^0-9]', '', 'g') LIKE '8%' THEN '0' || regexp_replace({c}, '[^0-9]', '', 'g') "
         "ELSE regexp_replace({c}, '[^0-9]', '', 'g') END")

_BIRTH = ("CASE WHEN regexp_full_match(substring(credential_no, 11, 2), '[0-9]{2}') "
          "THEN CAST(substring(credential_no, 11, 2) AS BIGINT) END")

DEIDENTIFY_CUSTOMERS_SQL = """
SELECT id, create_time, last_login_time, inviter_id, sha256(mobile) AS mobile, year, month, day FROM t_customer
"""

DEIDENTIFY_PERSONAL_INFO_SQL = f"""
SELECT {', '.join(PERSONAL_INFO_COLUMNS)}, {_BIRTH} AS birth_year,
  CASE WHEN {_BIRTH} > 37 THEN 2020 - 1900 - {_BIRTH} ELSE 2020 - 2000 - {_BIRTH} END AS age
FROM t_record_personal_info
"""

NORMALIZE_CONTACT_PHONE_SQL = f"""
SELECT id, regexp_replace(mobile, '[^0-9]', '', 'g') AS mobile_digits, {_NORM.format(c='mobile')} AS mobile_normalized
FROM t_contact
"""

CONTACT_CUSTOMER_MATCH_SQL = f"""
SELECT ct.id AS contact_id, ct.customer_id, cm.id AS contact_customer_id
FROM t_contact ct JOIN t_customer cm ON {_NORM.format(c='ct.mobile')} = cm.mobile
"""

LOAN_APPLICANT_AGE_SQL = f"""
SELECT id, {_BIRTH} AS birth_year,
  CASE WHEN {_BIRTH} > 37 THEN 2020 - 1900 - {_BIRTH} ELSE 2020 - 2000 - {_BIRTH} END AS age
FROM t_loan_app
"""

SHARED_IDENTIFIERS_SQL = f"""
WITH v AS (
  SELECT 'mobile' AS kind, {_NORM.format(c='mobile')} AS value, id FROM t_customer
  UNION ALL SELECT 'imei', imei, id FROM t_customer)
SELECT kind, sha256(value) AS value_hash, count(DISTINCT id) AS customers, min(id) AS first_id
FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY kind, value HAVING count(DISTINCT id) >= 2
"""

DEIDENTIFY_TABLES_SQL = """
SELECT 't_customer' AS table_name, (SELECT count(*) FROM t_customer) AS rows_written, 8 AS columns_written
UNION ALL SELECT 't_customer_install_info', (SELECT count(*) FROM t_customer_install_info), 11
UNION ALL SELECT 't_loan_app', (SELECT count(*) FROM t_loan_app), 10
UNION ALL SELECT 't_loan_app_status_log', (SELECT count(*) FROM t_loan_app_status_log), 8
UNION ALL SELECT 't_lpay', (SELECT count(*) FROM t_lpay), 19
UNION ALL SELECT 't_record_personal_info', (SELECT count(*) FROM t_record_personal_info), 33
UNION ALL SELECT 't_contact', (SELECT count(*) FROM t_contact ct
  LEFT JOIN t_customer cm ON """ + _NORM.format(c="ct.mobile") + """ = cm.mobile), 16
"""
