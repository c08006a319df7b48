"""Answer facts: one row per offset-feed response x question x chosen option.

The answer-fact target holds each response's header (id, survey, start and
finish in epoch seconds, status), two of its parameters (owner id as an
integer and ticket), and per question the question id, name and text answer
together with one chosen option name.  A load:

1. keeps one copy of each response id (latest fetch, then greatest fetch id,
   then first position);
2. keeps responses starting at or after the survey's cursor (greatest start
   already loaded) whose id is not yet in the target;
3. fans each response out to its questions and each question to its chosen
   options (a question with none keeps one row with a null option, a
   response without questions one row with null question columns);
4. sets aside rows the target cannot take (too wide, owner id not an
   integer) with the first rule they break, and appends the rest.

The fan-out is written as chained ``explode_outer`` over each response's own
arrays, so after step 1 nothing shuffles.  The joined form (separate header,
parameter, question and option tables joined back) is kept for data that
arrives already split; it equals the fused form whenever question ids are
unique within a response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.flags import is_chosen
from feedloom.functions.text import first_breach, longer_than, to_bigint
from feedloom.operators.conflicts import key_conflicts
from feedloom.operators.cursors import fact_cursors, since
from feedloom.operators.params import param_value
from feedloom.plans.landing import OFFSET, in_scope, landed_pages
from feedloom.session import new_run_dir
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.tables import ParquetTable, stage
from feedloom.sources.offset_feed import latest_responses
from feedloom.sources.tables import Landed

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("finish_date", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("ownerid_value", T.LongType()),
    T.StructField("ticket_value", T.StringType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("question_name", T.StringType()),
    T.StructField("answer_text", T.StringType()),
    T.StructField("option_name", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Declared widths of the target's text columns.
WIDTHS = {"status": 10, "ticket_value": 100, "question_name": 1000,
          "answer_text": 2000, "option_name": 1000}

REJECT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("option_name", T.StringType()),
    T.StructField("ownerid_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_HEADER = ["id", "survey_id", "start_date", "finish_date", "status"]


def fact_reason():
    """First rule a candidate row breaks, in the target's order of checks."""
    owner = F.col("ownerid_text")
    checks = [
        ("status", longer_than(F.col("status"), WIDTHS["status"])),
        ("ownerid", owner.isNotNull() & to_bigint(owner).isNull()),
        ("ticket_value", longer_than(F.col("ticket_value"), WIDTHS["ticket_value"])),
        ("question_name", longer_than(F.col("question_name"), WIDTHS["question_name"])),
        ("answer_text", longer_than(F.col("answer_text"), WIDTHS["answer_text"])),
        ("option_name", longer_than(F.col("option_name"), WIDTHS["option_name"])),
    ]
    return first_breach(checks)


def new_responses(pages: DataFrame, loaded: DataFrame | None,
                  lookback_seconds: int = 0) -> DataFrame:
    """Latest copy of each response; with ``loaded``, only those after the cursor and not loaded.

    The cursor is the survey's latest loaded start time.  A respondent who
    takes long to finish starts before responses already loaded, so
    ``lookback_seconds`` moves the cursor back by that much; responses the
    target already holds are skipped anyway, so the re-read adds nothing twice.
    """
    resps = latest_responses(pages)
    if loaded is None:
        return resps
    # The target repeats an id once per question and option; de-duplicating
    # on the map side shrinks the skip list before it is shuffled or broadcast.
    present = loaded.select("id").where(F.col("id").isNotNull()).distinct()
    resps = resps.join(present, "id", "left_anti")
    cursors = fact_cursors(loaded).select(
        "survey_id", (F.col("cursor") - F.lit(lookback_seconds)).alias("_cursor"))
    return (resps.join(cursors, "survey_id", "left")
            .where(since(F.col("start_date"), F.col("_cursor")))
            .drop("_cursor"))


def with_params(resps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Header fields plus the owner id text and ticket parameters (and ``carry`` columns)."""
    params = F.col("additional_params")
    return resps.select(*carry, *_HEADER, "answer",
                        param_value(params, "ownerid").alias("ownerid_text"),
                        param_value(params, "ticket").alias("ticket_value"))


def fact_candidates(resps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fused fan-out: one row per response x question x chosen option, with ``reason``.

    ``carry`` names extra response columns passed through to every row.
    """
    qs = with_params(resps, carry).select(*carry, *_HEADER, "ownerid_text", "ticket_value",
                                          F.explode_outer("answer").alias("q"))
    chosen = F.filter(F.col("q.question_answer.answer.options"),
                      lambda o: is_chosen(o["answer_value"]))
    rows = qs.select(*carry, *_HEADER, "ownerid_text", "ticket_value",
                     F.col("q.question_id").alias("question_id"),
                     F.col("q.question_name").alias("question_name"),
                     F.col("q.question_answer.answer.answer_text").alias("answer_text"),
                     F.explode_outer(chosen).alias("o"))
    rows = rows.withColumn("option_name", F.col("o.option_name")).drop("o")
    return rows.withColumn("reason", fact_reason())


def joined_candidates(resps: DataFrame) -> DataFrame:
    """Joined form: header, parameter, question and chosen-option tables joined back."""
    headers = resps.select(*_HEADER)
    params = with_params(resps).select(F.col("id").alias("p_id"), "ownerid_text", "ticket_value")
    questions = resps.select(F.col("id").alias("q_id"), F.explode("answer").alias("q")).select(
        "q_id", F.col("q.question_id").alias("question_id"),
        F.col("q.question_name").alias("question_name"),
        F.col("q.question_answer.answer.answer_text").alias("answer_text"))
    options = (resps.select(F.col("id").alias("o_id"), F.explode("answer").alias("q"))
               .select("o_id", F.col("q.question_id").alias("o_qid"),
                       F.explode("q.question_answer.answer.options").alias("o"))
               .where(is_chosen(F.col("o.answer_value")))
               .select("o_id", "o_qid", F.col("o.option_name").alias("option_name")))
    out = (headers
           .join(params, headers["id"] == params["p_id"], "left")
           .join(questions, headers["id"] == questions["q_id"], "left")
           .join(options, (headers["id"] == options["o_id"])
                 & (questions["question_id"] == options["o_qid"]), "left"))
    out = out.select(*_HEADER, "ownerid_text", "ticket_value", "question_id",
                     "question_name", "answer_text", "option_name")
    return out.withColumn("reason", fact_reason())


def accepted(cands: DataFrame) -> DataFrame:
    return (cands.where(F.col("reason").isNull())
            .withColumn("ownerid_value", to_bigint(F.col("ownerid_text")))
            .select(*FACT_COLUMNS))


def rejected(cands: DataFrame) -> DataFrame:
    return (cands.where(F.col("reason").isNotNull())
            .select("id", "question_id", "option_name", "ownerid_text", "reason"))


class FactLoad:
    """One answer-fact load against a target table, with its reject table."""

    def __init__(self, spark: SparkSession, target: ParquetTable, rejects: ParquetTable,
                 staging: str, joined: bool = False, lookback_seconds: int = 0):
        self.spark = spark
        self.target = target
        self.rejects = rejects
        self.staging = staging
        self.joined = joined
        self.lookback_seconds = lookback_seconds
        self._runs = 0

    def candidates(self, pages: DataFrame, incremental: bool) -> DataFrame:
        loaded = self.target.read(self.spark) if incremental else None
        resps = new_responses(pages, loaded, self.lookback_seconds)
        if not self.joined:
            return fact_candidates(resps)
        # The joined form reads the responses four times.
        return joined_candidates(stage(self.spark, resps, f"{self.staging}/responses-{self._runs}"))

    def run(self, pages: DataFrame, incremental: bool = True) -> DataFrame:
        """Load ``pages``; returns the appended rows (frozen, read from staging)."""
        return accepted(self.load(pages, incremental))

    def load(self, pages: DataFrame, incremental: bool = True) -> DataFrame:
        """Load ``pages``; returns all candidate rows (frozen), those set aside with their ``reason``."""
        self._runs += 1
        cands = stage(self.spark, self.candidates(pages, incremental),
                      f"{self.staging}/candidates-{self._runs}")
        self.rejects.append(rejected(cands))
        rows = accepted(cands)
        if incremental:
            self.target.append(rows)
        else:
            self.target.replace(rows)
        return cands


def refresh_facts(pages: DataFrame, target: KeyedTable, rejects: ParquetTable, staging: str) -> None:
    """Replace the target's rows of every response on ``pages`` by the facts of its newest copy.

    Neither the cursor nor the ids already loaded matter, so a response that
    was answered further since it was loaded is brought up to date.  Rows that
    the target cannot take go to ``rejects``; a response all of whose rows are
    rejected keeps what the target has.  ``target`` is keyed by ``id``.
    """
    cands = stage(target.spark, fact_candidates(latest_responses(pages)), f"{staging}/candidates")
    rejects.append(rejected(cands))
    target.merge(accepted(cands))


def _job(spark: SparkSession, folder: str, name: str, with_base: bool = True,
         joined: bool = False):
    run = new_run_dir(spark, name)
    landed = Landed(spark, folder)
    base = [landed.path("fact_loaded")] if with_base else []
    target = ParquetTable(f"{run}/fact_target", FACT_SCHEMA, base=base)
    load = FactLoad(spark, target, ParquetTable(f"{run}/fact_rejects", REJECT_SCHEMA),
                    f"{run}/staging", joined=joined)
    return landed, load


def answer_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load new offset-feed responses of ``folder`` into the answer-fact target."""
    landed, load = _job(spark, folder, "answer_facts")
    return load.run(landed.detail_pages)


def answer_facts_for_survey(spark: SparkSession, folder: str, survey_id: int | None = None,
                            landing: str | None = None) -> DataFrame:
    """Load one survey and leave the others alone; by default the one with the most landed pages.

    With ``landing``, the folder that ``land_pages`` wrote, only that survey's folders are read.
    """
    landed, load = _job(spark, folder, "answer_facts_for_survey")
    pages = landed_pages(spark, landing, OFFSET) if landing else landed.detail_pages
    if survey_id is None:
        most = (pages.where("survey_id is not null").groupBy("survey_id").count()
                .orderBy(F.desc("count"), "survey_id").first())
        if most is None:
            return load.run(pages.limit(0))
        survey_id = most.survey_id
    return load.run(in_scope(pages, [survey_id]))


def answer_facts_joined(spark: SparkSession, folder: str) -> DataFrame:
    """The same load computed in its joined form."""
    landed, load = _job(spark, folder, "answer_facts_joined", joined=True)
    return load.run(landed.detail_pages)


def answer_facts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the answer-fact target from every landed page, ignoring the existing target."""
    landed, load = _job(spark, folder, "answer_facts_backfill", with_base=False)
    return load.run(landed.detail_pages, incremental=False)


def answer_facts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the answer-fact target up to date with every landed page; returns the whole target."""
    run, landed = new_run_dir(spark, "answer_facts_refresh"), Landed(spark, folder)
    target = KeyedTable(spark, f"{run}/fact_target", FACT_SCHEMA, ["id"])
    target.replace(landed.fact_loaded)
    refresh_facts(landed.detail_pages, target, ParquetTable(f"{run}/fact_rejects", REJECT_SCHEMA), f"{run}/staging")
    return target.read()


def fact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the answer-fact target stored more than once, with their copy count.

    Blind appends (a load re-run before skipping loaded ids existed) leave
    identical rows; this lists them so they can be cleaned.  Copies are
    counted by a grouped aggregate that combines on the map side.
    """
    return (Landed(spark, folder).fact_loaded.groupBy(*FACT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def fact_header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of the answer-fact target stored with more than one header.

    The header is everything a fact row says about its response: survey,
    start, finish, status, owner id and ticket.  A response loaded twice
    with different values (a changed ticket) shows one row per version,
    with the rows carrying it.
    """
    header = ["survey_id", "start_date", "finish_date", "status", "ownerid_value", "ticket_value"]
    return key_conflicts(Landed(spark, folder).fact_loaded, ["id"], header)


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load and return the reject table it wrote."""
    landed, load = _job(spark, folder, "fact_rejects")
    load.run(landed.detail_pages)
    return load.rejects.read(spark)
