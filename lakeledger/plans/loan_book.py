"""The loan book through time: every version of a loan, what was known at each application, and moves between states.

All three look at rows "before" others.  None pairs the loans of a customer or the days of a loan: running sums over an ordered
table give the same answers, and customers or loans with a large share of all rows are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.operators.ordered import prefix_aggregates
from lakeledger.plans.publish import LOAN_COLUMNS
from lakeledger.plans.reports import local_date
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.tables import Tables

ACTIVE = ("CURRENT", "GRACE_PERIOD", "OVERDUE")
MONEY_SUM = "decimal(38,2)"


def loan_history(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every loan with the time from which, and until which, it was valid.

    Of several images of a loan at one instant the highest log sequence wins, then a change before the snapshot row, then a
    removal, then the greatest values.  A removal ends the version before it and has no row of its own.
    """
    image = F.struct(*LOAN_COLUMNS)
    removes = F.coalesce(F.col("kind") == "delete", F.lit(True))
    stored = loans.select("id", F.col("etldate").alias("valid_from"), F.struct(
        F.lit(0).cast("long").alias("sequence"), F.lit(False).alias("changed"), F.lit(False).alias("removes"), image.alias("loan")).alias("version"))
    changed = changes.where(F.col("etldate").isNotNull()).select("id", F.col("etldate").alias("valid_from"), F.struct(
        F.coalesce("etlindex", F.lit(0)).cast("long").alias("sequence"), F.lit(True).alias("changed"), removes.alias("removes"),
        image.alias("loan")).alias("version"))
    winners = stored.unionByName(changed).groupBy("id", "valid_from").agg(F.max("version").alias("version"))
    followed = prefix_aggregates(winners, "id", [F.col("valid_from").desc()], {"valid_to": ("last", "valid_from")})
    return followed.where("not version.removes").select("version.loan.*", "valid_from", "valid_to")


def known_before(asked: DataFrame, events: DataFrame, measures: dict[str, str]) -> DataFrame:
    """``asked`` (customer_id, at, loan_app_id) with the sum of each measure over the customer's ``events`` strictly before ``at``.

    ``measures`` maps column names to types; an event may leave any of them out as NULL.  Without events the sums are 0.
    """
    questions = asked.select("customer_id", "at", "loan_app_id", F.lit(0).alias("told"), *[F.lit(None).cast(t).alias(m) for m, t in measures.items()])
    told = events.select("customer_id", "at", F.lit(None).cast("long").alias("loan_app_id"), F.lit(1).alias("told"),
                         *[F.col(m).cast(t).alias(m) for m, t in measures.items()])
    order = [F.col("at").asc(), F.col("told").asc(), F.col("loan_app_id").asc()]  # at one instant, questions come before events
    sums = prefix_aggregates(questions.unionByName(told), "customer_id", order, {f"sum_{m}": ("sum", m) for m in measures})
    return sums.where("told = 0").select("customer_id", "at", "loan_app_id", *[
        F.coalesce(F.col(f"sum_{m}"), F.lit(0).cast(t)).alias(m) for m, t in measures.items()])


HISTORY = {"prior_loans": "long", "prior_issued": "long", "prior_issued_amount": MONEY_SUM, "prior_overdue": "long",
           "prior_paid_off": "long", "open_loans": "long"}


def _event(at: Column, **measures: Column) -> Column:
    return F.struct(at.alias("at"), *[measures.get(m, F.lit(None)).cast(t).alias(m) for m, t in HISTORY.items()])


def loan_events(loans: DataFrame, status_log: DataFrame) -> DataFrame:
    """(customer_id, at, the measures of HISTORY): what each loan adds to its customer's history, and when.

    A status counts from when both the loan and its log row exist.  Rows without a time never count.
    """
    def since(status: str) -> Column:
        return F.min(F.when(F.col("new_status") == status, F.col("create_time"))).alias(status)

    dated = status_log.where("loan_app_id is not null and create_time is not null")
    known = loans.where("customer_id is not null and create_time is not null").select("id", "customer_id", F.col("create_time").alias("applied"), "amount")
    firsts = dated.groupBy("loan_app_id").agg(since("CURRENT"), since("OVERDUE"), since("PAID_OFF"))

    def reached(status: str) -> Column:
        return F.when(F.col(status).isNotNull(), F.greatest("applied", status))

    one = F.lit(1)
    steps = F.array(_event(F.col("applied"), prior_loans=one),
                    _event(reached("CURRENT"), prior_issued=one, prior_issued_amount=F.col("amount")),
                    _event(reached("OVERDUE"), prior_overdue=one), _event(reached("PAID_OFF"), prior_paid_off=one))
    reached_steps = known.join(firsts, F.col("id") == F.col("loan_app_id"), "left").select("customer_id", F.inline(steps)).where("at is not null")

    is_open = F.coalesce(F.col("new_status").isin(*ACTIVE), F.lit(False)).cast("long")
    in_order = Window.partitionBy("loan_app_id").orderBy("create_time", "id")
    turns = (dated.select("loan_app_id", "create_time", (is_open - F.coalesce(F.lag(is_open).over(in_order), F.lit(0))).alias("opened"))
             .where("opened != 0"))
    opened = (turns.join(known, F.col("loan_app_id") == F.col("id"))
              .select("customer_id", F.inline(F.array(_event(F.greatest("applied", "create_time"), open_loans=F.col("opened"))))))
    return reached_steps.unionByName(opened)


def went_overdue(status_log: DataFrame) -> DataFrame:
    """(loan_app_id, went_overdue): true if the loan ever was overdue, false if it was only disbursed, else NULL."""
    seen = status_log.groupBy("loan_app_id").agg(F.max(F.col("new_status") == "OVERDUE").alias("overdue"),
                                                 F.max(F.col("new_status") == "CURRENT").alias("issued"))
    return seen.select("loan_app_id", F.when(F.col("overdue"), True).when(F.col("issued"), False).alias("went_overdue"))


def application_features(loans: DataFrame, status_log: DataFrame) -> DataFrame:
    """For every loan, the customer's history as known when it was applied for, and whether the loan went overdue."""
    asked = loans.select("customer_id", F.col("create_time").alias("at"), F.col("id").alias("loan_app_id"))
    history = known_before(asked, loan_events(loans, status_log), HISTORY)
    applied = loans.where("customer_id is not null and create_time is not null").select("customer_id", F.col("create_time").alias("at")).distinct()
    earlier = prefix_aggregates(applied, "customer_id", [F.col("at").asc()], {"last_apply_time": ("last", "at")})
    return (history.join(earlier, ["customer_id", "at"], "left").join(went_overdue(status_log), "loan_app_id", "left")
            .select("loan_app_id", "customer_id", F.col("at").alias("apply_time"), "prior_loans", "last_apply_time", "prior_issued",
                    "prior_issued_amount", "prior_overdue", "prior_paid_off", "open_loans", "went_overdue"))


def collection_roll_rates(status_log: DataFrame, schedule: Schedule = DEFAULT) -> DataFrame:
    """Share of active loans that move from one state to another between a day of the status log and the next.

    Loans that stay are not repeated for every day: per state, those that entered and left are summed up over the days.
    """
    dated = status_log.where("loan_app_id is not null and create_time is not null").withColumn("day", local_date("create_time", schedule))
    daily = dated.groupBy("loan_app_id", "day").agg(F.max_by("new_status", F.struct("create_time", "id")).alias("status"))
    following = Window.partitionBy("loan_app_id").orderBy("day")
    spells = daily.select("day", "status", F.lead("day").over(following).alias("until"), F.lead("status").over(following).alias("to_status"))
    active = spells.where(F.col("status").isin(*ACTIVE))
    entered = active.select(F.inline(F.array(F.struct("day", "status", F.lit(1).alias("n")),
                                             F.struct(F.col("until").alias("day"), "status", F.lit(-1).alias("n")))))
    net = entered.where("day is not null").groupBy("day", "status").agg(F.sum("n").alias("n"))
    days = dated.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, ACTIVE))).alias("status"))
    in_order = Window.partitionBy("status").orderBy("day")
    held = (days.join(net, ["day", "status"], "left")
            .select(F.col("day").alias("from_date"), F.col("status").alias("from_status"), F.lead("day").over(in_order).alias("to_date"),
                    F.sum(F.coalesce("n", F.lit(0))).over(in_order).alias("held")).where("to_date is not null and held > 0"))
    moved = (active.where("until is not null").groupBy(F.col("until").alias("to_date"), F.col("status").alias("from_status"), "to_status")
             .agg(F.count("*").alias("loans")))
    gone = moved.groupBy("to_date", "from_status").agg(F.sum("loans").alias("gone"))
    stayed = held.join(gone, ["to_date", "from_status"], "left").select(
        "from_date", "from_status", F.col("from_status").alias("to_status"), "to_date", (F.col("held") - F.coalesce("gone", F.lit(0))).alias("loans"), "held")
    both = held.join(moved, ["to_date", "from_status"]).select(stayed.columns).unionByName(stayed.where("loans > 0"))
    return (both.groupBy("from_date", "from_status", "to_status", "to_date").agg(F.sum("loans").alias("loans"), F.first("held").alias("held"))
            .select("from_date", "from_status", "to_status", "to_date", "loans", (F.col("loans") / F.col("held")).alias("share")))


def run_loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loan_history(t["t_loan_app"], t["t_loan_app_changes"])


def run_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return application_features(t["t_loan_app"], t["t_loan_app_status_log"])


def run_collection_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_roll_rates(Tables(spark, tables_dir)["t_loan_app_status_log"])


# --- The same results in plain SQL, comparing every pair of rows ---

LOAN_HISTORY_SQL = f"""
WITH images AS (
  SELECT {', '.join(LOAN_COLUMNS)}, etldate, 0 AS sequence, 0 AS changed, 0 AS removes FROM t_loan_app
  UNION ALL
  SELECT {', '.join(LOAN_COLUMNS)}, etldate, coalesce(etlindex, 0), 1, CAST(coalesce(kind = 'delete', true) AS INT)
  FROM t_loan_app_changes WHERE etldate IS NOT NULL),
winners AS (
  SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY id, etldate ORDER BY sequence DESC, changed DESC, removes DESC,
    {', '.join(f'{c} DESC NULLS LAST' for c in LOAN_COLUMNS)}) = 1),
followed AS (SELECT *, lead(etldate) OVER (PARTITION BY id ORDER BY etldate) AS valid_to FROM winners)
SELECT {', '.join(LOAN_COLUMNS)}, etldate AS valid_from, valid_to FROM followed WHERE removes = 0
"""

APPLICATION_FEATURES_SQL = """
WITH earlier AS (
  SELECT a.id AS loan, b.id AS prior, b.create_time, b.amount, count(*) FILTER (s.new_status = 'CURRENT') > 0 AS issued,
    count(*) FILTER (s.new_status = 'OVERDUE') > 0 AS overdue, count(*) FILTER (s.new_status = 'PAID_OFF') > 0 AS paid_off,
    arg_max(coalesce(s.new_status, ''), (s.create_time, s.id)) IN ('CURRENT', 'OVERDUE', 'GRACE_PERIOD') AS open
  FROM t_loan_app a JOIN t_loan_app b ON a.customer_id = b.customer_id AND b.create_time < a.create_time
  LEFT JOIN t_loan_app_status_log s ON s.loan_app_id = b.id AND s.create_time < a.create_time GROUP BY ALL),
known AS (
  SELECT loan, count(*) AS prior_loans, max(create_time) AS last_apply_time, count(*) FILTER (issued) AS prior_issued,
    sum(amount) FILTER (issued) AS prior_issued_amount, count(*) FILTER (overdue) AS prior_overdue,
    count(*) FILTER (paid_off) AS prior_paid_off, count(*) FILTER (open) AS open_loans FROM earlier GROUP BY loan),
outcome AS (
  SELECT loan_app_id, bool_or(new_status = 'OVERDUE') AS overdue, bool_or(new_status = 'CURRENT') AS issued
  FROM t_loan_app_status_log GROUP BY loan_app_id)
SELECT a.id AS loan_app_id, a.customer_id, a.create_time AS apply_time, coalesce(prior_loans, 0) AS prior_loans, last_apply_time,
  coalesce(prior_issued, 0) AS prior_issued, CAST(coalesce(prior_issued_amount, 0) AS DECIMAL(38, 2)) AS prior_issued_amount,
  coalesce(prior_overdue, 0) AS prior_overdue, coalesce(prior_paid_off, 0) AS prior_paid_off, coalesce(open_loans, 0) AS open_loans,
  CASE WHEN o.overdue THEN true WHEN o.issued THEN false END AS went_overdue
FROM t_loan_app a LEFT JOIN known ON known.loan = a.id LEFT JOIN outcome o ON o.loan_app_id = a.id
"""

COLLECTION_ROLL_RATES_SQL = """
WITH dated AS (
  SELECT * EXCLUDE (day), CAST(timezone('UTC', create_time) + INTERVAL 7 HOUR AS DATE) AS day FROM t_loan_app_status_log
  WHERE loan_app_id IS NOT NULL AND create_time IS NOT NULL),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM dated)),
daily AS (
  SELECT loan_app_id, day, new_status FROM dated
  QUALIFY row_number() OVER (PARTITION BY loan_app_id, day ORDER BY create_time DESC, id DESC) = 1),
spells AS (SELECT *, lead(day) OVER (PARTITION BY loan_app_id ORDER BY day) AS until FROM daily),
book AS (
  SELECT days.day, days.next_day, loan_app_id, new_status FROM days
  JOIN spells ON spells.day <= days.day AND (until > days.day OR until IS NULL)),
moves AS (
  SELECT a.day AS from_date, a.new_status AS from_status, b.new_status AS to_status, a.next_day AS to_date, count(*) AS loans
  FROM book a JOIN book b ON a.loan_app_id = b.loan_app_id AND a.next_day = b.day
  WHERE a.new_status IN ('CURRENT', 'GRACE_PERIOD', 'OVERDUE') GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY from_date, from_status) AS share FROM moves
"""
