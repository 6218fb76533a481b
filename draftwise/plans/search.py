"""Lineup search jobs: seeding, scoring and evolving populations for every
search draft, with each generation persisted so a stopped search resumes."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from draftwise.operators import drafts as dr
from draftwise.operators import search as gs
from draftwise.operators.catalog import TraitLookup, known_ids
from draftwise.plans.catalog import trait_lookup
from draftwise.plans.drafts import pool_lookup, recommend_last_pick
from draftwise.plans.models import score_lineups, team_scorer
from draftwise.session import derived_path
from draftwise.sources.tables import read_table, table_state


class SearchContext:
    """Inputs shared by the search steps of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, config: gs.SearchConfig | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config or gs.SearchConfig()
        self.lookup: TraitLookup = trait_lookup(spark, data_dir)
        self.pools = pool_lookup(spark, data_dir, self.lookup)
        self.drafts = dr.search_drafts(read_table(spark, data_dir, "drafts"), self.lookup)
        self._scorer = None

    @property
    def scorer(self):
        if self._scorer is None:
            self._scorer = team_scorer(
                self.spark, self.data_dir, scale=gs.FITNESS_SCALE, out_col="fitness", lookup=self.lookup, vectorized=True,
                spread=False,
            )
        return self._scorer

    @property
    def scorer_probability(self):
        """The same network as ``scorer``, giving ``win_probability`` instead of fitness."""
        return team_scorer(self.spark, self.data_dir, lookup=self.lookup, vectorized=True)

    def seeded(self) -> tuple[DataFrame, DataFrame]:
        return gs.seed_population(self.drafts, self.pools, self.config.size, self.config.seed)

    def scored_seed(self) -> DataFrame:
        return gs.score_population(self.seeded()[0], self.scorer)


POPULATION = gs.POPULATION_COLUMNS


def seed_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial population of every search draft (drafts that cannot be filled give none)."""
    return SearchContext(spark, data_dir).seeded()[0].select("request_id", "individual_id", "cohort", "lineup")


def unfillable_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search drafts whose role pools cannot fill their open slots."""
    return SearchContext(spark, data_dir).seeded()[1]


def score_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial population with fitness = 10,000 x win probability."""
    return SearchContext(spark, data_dir).scored_seed().select(*POPULATION)


def breeding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mature individuals of the scored initial population breed."""
    return gs.breeding_split(SearchContext(spark, data_dir).scored_seed()).select("request_id", "individual_id", "breeds")


def cumulative_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fitness per draft, fittest first, over the scored initial population."""
    return gs.cumulative_fitness(SearchContext(spark, data_dir).scored_seed()).select(
        "request_id", "individual_id", "position", "running"
    )


def population_mean_fitness(spark: SparkSession, data_dir: str, drop_worst: int = 0) -> DataFrame:
    """Mean fitness per draft after dropping the worst individuals."""
    return gs.mean_fitness(SearchContext(spark, data_dir).scored_seed(), drop_worst)


def _parents(ctx: SearchContext) -> DataFrame:
    split = gs.breeding_split(ctx.scored_seed(), ctx.config.share)
    return gs.select_parents(split.filter("breeds").drop("breeds"), ctx.config.seed, 0)


def crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One child per roulette-selected pair of the scored initial population."""
    ctx = SearchContext(spark, data_dir)
    return gs.crossover(_parents(ctx), ctx.config.mix, ctx.config.seed, 0)


def mutate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first generation's crossed children after mutation."""
    ctx = SearchContext(spark, data_dir)
    children = gs.offspring(_parents(ctx), ctx.config.mix, ctx.config.seed, 0)
    return gs.mutate(children, ctx.pools, ctx.config.rate, ctx.config.seed, 0).select("request_id", "individual_id", "lineup")


def halve_offspring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first generation's scored children cut to half by tournaments."""
    ctx = SearchContext(spark, data_dir)
    children = gs.mutate(gs.offspring(_parents(ctx), ctx.config.mix, ctx.config.seed, 0), ctx.pools, ctx.config.rate, ctx.config.seed, 0)
    scored = gs.score_population(children, ctx.scorer)
    return gs.halve_offspring(scored, ctx.config.seed, 0).select("request_id", "individual_id", "lineup", "fitness")


def survive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored initial population with its mature cohort cut to half the population size."""
    ctx = SearchContext(spark, data_dir)
    return gs.survive(ctx.scored_seed(), ctx.config.keep, ctx.config.seed, 0).select(*POPULATION)


def age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored initial population aged by one generation."""
    return gs.age_cohorts(SearchContext(spark, data_dir).scored_seed()).select(*POPULATION)


# ---------------------------------------------------------------- persisted search


def _store(ctx: SearchContext) -> str:
    key = os.path.abspath(ctx.data_dir) if "://" not in ctx.data_dir else ctx.data_dir
    state = table_state(ctx.spark, ctx.data_dir, "champions", "drafts", "matches")
    return derived_path(ctx.spark, "search", key, repr(ctx.config), state)


def _progress(spark: SparkSession, root: str) -> dict[str, str]:
    try:
        rows = spark.read.parquet(f"{root}/_progress").collect()
    except AnalysisException:
        return {}
    return {r["step"]: r["path"] for r in rows}


def _record(spark: SparkSession, root: str, step: str, path: str) -> None:
    spark.createDataFrame([(step, path)], "step string, path string").write.mode("append").parquet(f"{root}/_progress")


def _persist(spark: SparkSession, root: str, step: str, df: DataFrame) -> DataFrame:
    path = f"{root}/{step}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    _record(spark, root, step, path)
    return spark.read.parquet(path)


def _generation_name(g: int) -> str:
    return f"generation_{g + 1:04d}"


def search_generation_step(spark: SparkSession, data_dir: str, generation: int = 0) -> DataFrame:
    """One generation (breed, age, survive) applied to the scored initial population, persisted."""
    ctx = SearchContext(spark, data_dir)
    root = _store(ctx) + "/single_step"
    done = _progress(spark, root)
    step = _generation_name(generation)
    if step in done:
        return spark.read.parquet(done[step]).select(*POPULATION)
    nxt = gs.generation_step(ctx.scored_seed(), generation, ctx.pools, ctx.scorer, ctx.config)
    return _persist(spark, root, step, nxt).select(*POPULATION)


def run_search(ctx: SearchContext, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Evolve every search draft's population and return ``(solutions, unfillable)``.

    Each generation is written to the shared root and recorded; a rerun
    resumes after the last recorded generation, and a finished search is read
    back instead of recomputed.
    """
    spark = ctx.spark
    root = root or _store(ctx)
    done = _progress(spark, root)
    if "solutions" in done:
        return spark.read.parquet(done["solutions"]), spark.read.parquet(done["unfillable"])
    if "unfillable" not in done or _generation_name(-1) not in done:
        population, unfillable = ctx.seeded()
        if "unfillable" not in done:
            _persist(spark, root, "unfillable", unfillable)
        if _generation_name(-1) not in done:
            _persist(spark, root, _generation_name(-1), gs.score_population(population, ctx.scorer))
        done = _progress(spark, root)
    start = max(g for g in range(-1, ctx.config.generations) if _generation_name(g) in done)
    population = spark.read.parquet(done[_generation_name(start)])
    for g in range(start + 1, ctx.config.generations):
        step = gs.generation_step(population, g, ctx.pools, ctx.scorer, ctx.config)
        population = _persist(spark, root, _generation_name(g), step)
    solutions = _persist(spark, root, "solutions", gs.top_solutions(population, ctx.config.size))
    return solutions, spark.read.parquet(done["unfillable"])


def search_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 fittest completed lineups of every search draft after 50 generations."""
    solutions, _ = run_search(SearchContext(spark, data_dir))
    return solutions.select("request_id", "rank", "lineup", "fitness")


def progress_so_far(ctx: SearchContext, root: str | None = None) -> DataFrame:
    """Each draft's fitness after every generation that is stored, also while the search still runs.

    Generation 0 is the population before the first one.
    """
    spark, done = ctx.spark, _progress(ctx.spark, root or _store(ctx))
    stored = [(g + 1, done[_generation_name(g)]) for g in range(-1, ctx.config.generations) if _generation_name(g) in done]
    populations = [spark.read.parquet(path).select("request_id", "cohort", "fitness", F.lit(g).alias("generation")) for g, path in stored]
    if not populations:
        return spark.createDataFrame([], "request_id bigint, generation int, n_mature bigint, mean_fitness double, best_fitness double")
    mature = F.col("cohort") == gs.MATURE
    return reduce(DataFrame.union, populations).groupBy("request_id", "generation").agg(
        F.count_if(mature).alias("n_mature"), F.avg(F.when(mature, F.col("fitness"))).alias("mean_fitness"), F.max("fitness").alias("best_fitness")
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft's mean and best fitness before the search and after each of its generations."""
    ctx = SearchContext(spark, data_dir)
    run_search(ctx)
    return progress_so_far(ctx)


def lineup_slot_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per open slot and champion among each draft's search solutions."""
    ctx = SearchContext(spark, data_dir)
    solutions, _ = run_search(ctx)
    return gs.slot_votes(solutions, ctx.drafts)


# ---------------------------------------------------------------- answers


def answer_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer for every lineup request, whatever it asks for.

    Full drafts are scored, last picks recommended and all other open drafts
    searched. A request without an answer gets the reason: what is wrong with
    it, or ``no_answer`` if nothing fits.
    """
    drafts = read_table(spark, data_dir, "drafts")
    checked = dr.draft_validation(drafts, known_ids(read_table(spark, data_dir, "champions")), "lineup")
    no_champion, no_lineup = F.lit(None).cast("int"), F.lit(None).cast("array<int>")
    answer = lambda df, kind, champion, found, p: df.select(
        "request_id", F.lit(kind).alias("kind"), champion.alias("_champion"), found.alias("_found"), p.alias("win_probability")
    )
    p = F.col("win_probability")
    answers = (
        answer(score_lineups(spark, data_dir), "complete", no_champion, no_lineup, p)
        .unionByName(answer(recommend_last_pick(spark, data_dir), "last_pick", F.col("champion_id"), no_lineup, p))
        .unionByName(answer(
            search_lineups(spark, data_dir).where("rank = 1"), "search", no_champion, F.col("lineup"), F.col("fitness") / gs.FITNESS_SCALE
        ))
    )
    open_slot = F.array_position("lineup", dr.OPEN) - 1
    lineup = (
        F.when(p.isNull(), no_lineup)
        .when(F.col("kind") == "complete", F.col("lineup"))
        .when(F.col("kind") == "last_pick", dr.fill_slot(F.col("lineup"), open_slot, F.col("_champion")))
        .otherwise(F.col("_found"))
    )
    reason = F.coalesce("reason", F.when(p.isNull(), F.lit("no_answer")))
    return checked.join(answers, ["request_id", "kind"], "left").select(
        "request_id", "kind", lineup.alias("lineup"), "win_probability", reason.alias("reason")
    )


def run_answer_drafts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all answers as one table, and the invalid requests with their reason."""
    answer_drafts(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/answers")
    answers = spark.read.parquet(f"{out_dir}/answers")
    invalid = answers.where("kind IS NULL").select("request_id", "reason")
    read_table(spark, data_dir, "drafts").join(invalid, "request_id").write.mode("errorifexists").parquet(f"{out_dir}/drafts_quarantine")
    return answers
