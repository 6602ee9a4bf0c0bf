"""Overdue risk: learn from past loans, score the next loan of every customer, and test the model on later loans.

A loan is described by its application and by what was on record before it: the customer's earlier loans with the states they
had reached by then, their plans, and how long the customer has been known.  Later states never count, so the model sees in
learning what it will see in scoring.  The label is whether a settled loan had gone overdue.  The model is a logistic
regression of Spark ML, which aggregates gradients over the cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.identity import age_from_birth_year, id_birth_year
from lakeledger.functions.money import net_paid
from lakeledger.functions.timeparts import utc
from lakeledger.operators.ordered import prefix_aggregates
from lakeledger.plans.loan_book import HISTORY, MONEY_SUM, known_before, loan_events, went_overdue
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.tables import Tables

LOAN_TYPES = ("PAYDAY", "RE_PAYDAY", "ROLLOVER")
PAYMENTS = {"prior_paid": MONEY_SUM, "prior_penalties": MONEY_SUM}
COUNTS = ("prior_loans", "prior_issued", "prior_overdue", "prior_paid_off", "open_loans")
FEATURES = ("log_amount", *[f"type_{t.lower()}" for t in LOAN_TYPES], *COUNTS, "overdue_share", "log_prior_paid", "log_prior_penalties",
            "tenure_days", "age", "age_missing", "has_record", "has_install")
APPLICATION = ("loan_app_id", "customer_id", "at", "amount", "loan_type", "credential_no")
GROUPS = 10


def applications(loans: DataFrame) -> DataFrame:
    """What the applications themselves say; those without a time can't be placed in history and are left out."""
    return loans.where("create_time is not null").select(F.col("id").alias("loan_app_id"), "customer_id", F.col("create_time").alias("at"),
                                                          "amount", "loan_type", "credential_no")


def next_applications(customers: DataFrame, loans: DataFrame, at: datetime) -> DataFrame:
    """Every customer applying at ``at`` for an amount like the last one; new customers for the average first amount.

    The customer's id stands in for that of the loan."""
    last = loans.where("customer_id is not null").groupBy("customer_id").agg(
        F.max_by("amount", "id").alias("last_amount"), F.max_by("credential_no", "id").alias("credential_no"))
    usual = loans.where(F.col("loan_type") == LOAN_TYPES[0]).agg(F.avg("amount")).first()[0]
    kind = F.when(F.col("last_amount").isNull(), LOAN_TYPES[0]).otherwise(LOAN_TYPES[1])
    return (customers.select(F.col("id").alias("customer_id")).join(last, "customer_id", "left")
            .select(F.col("customer_id").alias("loan_app_id"), "customer_id", F.lit(at).alias("at"),
                    F.coalesce("last_amount", F.lit(usual)).alias("amount"), kind.alias("loan_type"), "credential_no"))


def payment_events(loans: DataFrame, lpay: DataFrame) -> DataFrame:
    """(customer_id, at, the measures of PAYMENTS): what each plan row says, from when it was recorded."""
    plans = lpay.where("etldate is not null").select("loan_app_id", F.col("etldate").alias("recorded"), net_paid().alias("prior_paid"),
                                                     F.coalesce("default_accr", F.lit(0)).alias("prior_penalties"))
    known = loans.where("customer_id is not null and create_time is not null").select(F.col("id").alias("loan_app_id"), "customer_id", "create_time")
    return plans.join(known, "loan_app_id").select("customer_id", F.greatest("recorded", "create_time").alias("at"), *PAYMENTS)


def described(asked: DataFrame, t: Tables | dict, schedule: Schedule = DEFAULT, payments: bool = True) -> DataFrame:
    """``asked`` (the columns of APPLICATION) with FEATURES, from records before ``at`` only."""
    events, measures = loan_events(t["t_loan_app"], t["t_loan_app_status_log"]), HISTORY | PAYMENTS
    if payments:
        events = events.unionByName(payment_events(t["t_loan_app"], t["t_lpay"]), allowMissingColumns=True)
    else:
        events = events.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in PAYMENTS.items()])
    history = (known_before(asked.select("customer_id", "at", "loan_app_id"), events, measures)
               .groupBy("loan_app_id", "at").agg(*[F.max(name).alias(name) for name in measures]))

    def first(table: str, time: str, name: str) -> DataFrame:
        return t[table].where("customer_id is not null").groupBy("customer_id").agg(F.min(time).alias(name))

    registered = t["t_customer"].groupBy(F.col("id").alias("customer_id")).agg(F.min("create_time").alias("registered"))
    rows = (asked.join(history, ["loan_app_id", "at"]).join(registered, "customer_id", "left")
            .join(first("t_record_personal_info", "create_time", "recorded"), "customer_id", "left")
            .join(first("t_customer_install_info", "install_time", "installed"), "customer_id", "left"))
    age = age_from_birth_year(id_birth_year("credential_no"), schedule.as_of_year)
    tenure = (F.unix_micros("at") - F.unix_micros("registered")) / 86_400e6

    def number(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    features = {"log_amount": F.log1p(F.greatest(number(F.col("amount")), F.lit(0.0))),
                **{f"type_{kind.lower()}": F.col("loan_type") == kind for kind in LOAN_TYPES}, **{name: F.log1p(F.greatest(name, F.lit(0))) for name in COUNTS},
                "overdue_share": F.col("prior_overdue") / (F.col("prior_issued") + 1),
                **{f"log_{name}": F.log1p(F.greatest(number(F.col(name)), F.lit(0.0))) for name in PAYMENTS},
                "tenure_days": F.greatest(tenure, F.lit(0.0)), "age": age, "age_missing": age.isNull(),
                "has_record": F.col("recorded") < F.col("at"), "has_install": F.col("installed") < F.col("at")}
    return rows.select("loan_app_id", "customer_id", "at", *[number(features[name]).alias(name) for name in FEATURES])


def settled(rows: DataFrame, status_log: DataFrame) -> DataFrame:
    """The described loans that went overdue (``label`` 1) or were paid off without that (0).

    A loan still running teaches nothing yet; as a good one it would make recent loans look safer than they are."""
    seen = status_log.groupBy("loan_app_id").agg(F.max(F.col("new_status") == "OVERDUE").alias("overdue"),
                                                 F.max(F.col("new_status") == "PAID_OFF").alias("paid_off"))
    return rows.join(seen.where("overdue or paid_off"), "loan_app_id").withColumn("label", F.col("overdue").cast("double")).drop("overdue", "paid_off")


def fit(training: DataFrame, reg_param: float = 0.01) -> PipelineModel | None:
    """None if there is nothing to learn from."""
    if training.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=reg_param, maxIter=50)]).fit(training)


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``overdue_probability`` in place of the features; 0.5 without a model."""
    scored = model.transform(rows) if model else rows
    chance = vector_to_array("probability")[1] if model else F.lit(0.5)
    return scored.select(*[c for c in rows.columns if c not in FEATURES], chance.alias("overdue_probability"))


def overdue_risk_model(t: Tables | dict, schedule: Schedule = DEFAULT) -> DataFrame:
    """Fit on all settled loans and return (customer_id, overdue_probability) for every customer."""
    loans = t["t_loan_app"]
    model = fit(settled(described(applications(loans), t, schedule), t["t_loan_app_status_log"]))
    asked = next_applications(t["t_customer"], loans, schedule.run_ts)
    return score(model, described(asked, t, schedule)).select("customer_id", "overdue_probability")


def risk_model_backtest(t: Tables | dict, since: datetime, schedule: Schedule = DEFAULT) -> DataFrame:
    """Learn as if it were ``since``, score the loans applied for from then on, and compare by groups of falling score.

    Loans are ranked in ranges over many tasks.  Group sizes differ by one at most, larger ones first.  Plans hold only their
    last state, so payments aren't used."""
    log, now = t["t_loan_app_status_log"], F.lit(since)
    rows = described(applications(t["t_loan_app"]), t, schedule, payments=False)
    model = fit(settled(rows.where(F.col("at") < now), log.where(F.col("create_time") < now)))
    outcome = went_overdue(log).where("went_overdue is not null")
    scored = score(model, rows.where(F.col("at") >= now).join(outcome, "loan_app_id")).select(
        "loan_app_id", F.col("went_overdue").cast("double").alias("label"), "overdue_probability", F.lit(1).alias("all"), F.lit(1).cast("long").alias("one"))
    ranked = prefix_aggregates(scored, "all", [F.col("overdue_probability").desc(), F.col("loan_app_id").asc()], {"place": ("sum", "one")})
    size, rest = divmod(scored.count(), GROUPS)
    place = F.coalesce("place", F.lit(0))
    later = F.floor((place - rest * (size + 1)) / max(size, 1)) + rest
    group = F.when(place < rest * (size + 1), F.floor(place / (size + 1))).otherwise(later) + 1
    return ranked.groupBy(group.cast("int").alias("score_group")).agg(
        F.count("*").alias("loans"), F.avg("overdue_probability").alias("predicted_overdue"), F.avg("label").alias("actual_overdue"))


def run_overdue_risk_model(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    return overdue_risk_model(Tables(spark, tables_dir), schedule)


def run_risk_model_backtest(spark: SparkSession, tables_dir: str, since: datetime = utc(2020, 5, 1)) -> DataFrame:
    return risk_model_backtest(Tables(spark, tables_dir), since)
