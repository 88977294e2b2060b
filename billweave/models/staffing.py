"""Staffing recommendations for clients, based on the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from billweave.functions.nulls import all_not_null
from billweave.functions.numbers import zero_if_null
from billweave.graph.model import OWNS, WORKED_FOR, WORKED_ON, StoredGraph
from billweave.operators.joins import join_skewed, replicate_rows, union_all
from billweave.operators.ordered import top_n_per_group, with_running_sums
from billweave.operators.propagation import propagate_labels
from billweave.sources.scratch import materialize, materialize_all

LABEL_PROPAGATION_ITERATIONS = 3
# A client's affinity for a team it has never used, compared with 1 for a team that supplies all its staff.
BASE_AFFINITY = 1e-3

_PAIR_KEY = ["customer_name", "employee_name"]


def suggest_staff(graph: StoredGraph, top_n: int = 5) -> DataFrame:
    """For each client with staff, return the top-scoring employees who have not worked for it yet.

    Teams are inferred from the WORKED_FOR edges. An employee's score is their team's share of the
    client's staff, times a popularity weight that grows with the employee's client count. Having
    already worked on a project owned solely by this client adds 1.

    Within a team the score is monotonic in popularity, so the exact top N are among the highest-ranked
    members of each team the client uses and of the whole firm. All other pairs are pruned before scoring.
    """
    edges, project_staffing = materialize_all(
        graph.links(WORKED_FOR)
        .filter(all_not_null(*_PAIR_KEY))
        .select(*_PAIR_KEY, lit(1).alias("weight"))
        .distinct(),
        _get_project_staffing(graph),
    )
    employees = materialize(_assign_teams(edges))
    edges_with_teams = join_skewed(edges, employees, "employee_name")
    team_counts, staff_counts = materialize_all(
        edges_with_teams.groupBy("customer_name", "team").agg(
            count("*").alias("known")
        ),
        edges.groupBy("customer_name").agg(count("*").alias("staff")),
    )
    candidates = (
        union_all(
            [
                _select_team_candidates(employees, team_counts, staff_counts, top_n),
                project_staffing,
                edges,
            ]
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            zero_if_null(F.max("on_project")).alias("on_project"),
            F.max("weight").isNull().alias("is_new"),
        )
        .filter("is_new")
    )

    enriched = join_skewed(
        join_skewed(candidates, employees, "employee_name"),
        staff_counts,
        "customer_name",
    )
    enriched = join_skewed(enriched, team_counts, ["customer_name", "team"], "left")
    affinity = BASE_AFFINITY + zero_if_null("known") / col("staff")
    popularity = col("clients") / (col("clients") + 1)
    scored = enriched.select(
        *_PAIR_KEY, (col("on_project") + affinity * popularity).alias("score")
    )
    suggestions = top_n_per_group(
        scored,
        ["customer_name"],
        [desc("score"), "employee_name"],
        top_n,
        "suggestion_rank",
    )
    return suggestions.select(
        "customer_name", "suggestion_rank", "employee_name", "score"
    )


def with_confirmation(suggestions: DataFrame, time_entries: DataFrame) -> DataFrame:
    """Add a ``confirmed`` flag that is true if the employee has a time entry for the client."""
    booked_pairs = (
        time_entries.select(*_PAIR_KEY).distinct().withColumn("confirmed", lit(True))
    )
    flagged = suggestions.join(booked_pairs, _PAIR_KEY, "left").fillna(
        {"confirmed": False}
    )
    return flagged.select(*suggestions.columns, "confirmed")


def _assign_teams(edges: DataFrame) -> DataFrame:
    """Return each employee's number of ``clients`` and the ``team`` assigned by label propagation."""
    _, teams = propagate_labels(
        edges, "customer_name", "employee_name", LABEL_PROPAGATION_ITERATIONS
    )
    employees = edges.groupBy("employee_name").agg(count("*").alias("clients"))
    return employees.join(teams.withColumnRenamed("label", "team"), "employee_name")


def _select_team_candidates(
    employees: DataFrame, team_counts: DataFrame, staff_counts: DataFrame, top_n: int
) -> DataFrame:
    """Select the employees with the most clients from each team a client uses.

    Enough are selected to leave ``top_n`` after excluding the client's existing staff.
    The whole firm is treated as an additional team with a null name.
    """
    pool = struct("team").alias("pool")
    members = union_all([employees, employees.drop("team")]).select(
        pool, "employee_name", "clients"
    )
    ranked = with_running_sums(
        members, ["pool"], [desc("clients"), "employee_name"], {"place": lit(1)}
    )
    client_pools = union_all(
        [team_counts, staff_counts.withColumnRenamed("staff", "known")]
    ).select("customer_name", pool, "known")
    candidate_ranks = replicate_rows(client_pools, col("known") + top_n, "place")
    return join_skewed(candidate_ranks, ranked, ["pool", "place"]).select(*_PAIR_KEY)


def _get_project_staffing(graph: StoredGraph) -> DataFrame:
    """Return client-employee pairs linked by a project. Project names with several owners are ambiguous and skipped."""
    sole_owners = (
        graph.links(OWNS)
        .groupBy("project_id")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.max("customer_name").alias("last_owner"),
        )
        .filter("customer_name = last_owner")
    )
    assignments = join_skewed(graph.links(WORKED_ON), sole_owners, "project_id")
    return assignments.select(*_PAIR_KEY, lit(1).alias("on_project")).distinct()
