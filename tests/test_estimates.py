"""Tests for approximate and ML-based operators against exact results or known patterns in synthetic logs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from hostlens.operators import sketches
from hostlens.operators.clustering import cluster_hosts
from hostlens.operators.recommend import approx_similar_users
from hostlens.operators.templates import mine_log_templates
from hostlens.queries import hosts, sessions
from hostlens.queries.common_sql import PROCESS, TIMESTAMPED_LINES
from hostlens.session import overridden
from hostlens.sources.tables import create_small_table
from tests.support import make_logs, rows, run_sql, sample_dir
from tests.two_hosts import make_login_line


def test_approx_distinct_users_within_five_percent(spark):
    users = {"a": range(30_000), "b": range(25_000, 45_000), "c": range(3)}
    logs = make_logs(
        spark,
        {
            host: [make_login_line(f"n{user_id}") for user_id in user_ids]
            for host, user_ids in users.items()
        },
    )
    estimates = {
        row.host: row
        for row in sketches.approx_distinct_users(
            sketches.user_sketches(logs)
        ).collect()
    }
    assert estimates[None].n_sessions == 50_003
    for host, exact_count in {"a": 30_000, "b": 20_000, "c": 3, None: 45_000}.items():
        assert estimates[host].approx_users == pytest.approx(exact_count, rel=0.05)


def test_approx_frequent_errors_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    exact_counts = {
        " error flood": 20_000,
        " error just in": 300,
        " error just out": 179,
    }
    exact_counts |= {
        f" error {number}": 1 for number in range(60_000 - sum(exact_counts.values()))
    }
    lines = [f"h{message}" for message in Counter(exact_counts).elements()] + [
        "error"
    ] * 500
    random.Random(1).shuffle(lines)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        frequent_errors = sketches.approx_frequent_errors(
            make_logs(spark, {"h": lines})
        ).collect()
    assert {row.message for row in frequent_errors} == {
        " error flood",
        " error just in",
    }
    assert all(
        row.n_total == 60_000 and abs(row.approx_n - exact_counts[row.message]) <= 60
        for row in frequent_errors
    )


def test_delay_quantiles_within_rank_error_bound(spark, awkward_dir):
    for data_dir in (awkward_dir, sample_dir("sf0.01")):
        delays = defaultdict(list)
        sql = f"SELECT host, epoch_us(received_at) - epoch_us(logged_at) AS delay FROM {TIMESTAMPED_LINES} ORDER BY delay"
        for host, delay in run_sql(sql, data_dir)[1]:
            if delay is not None:
                delays[host].append(delay / 1e6)
        estimates = hosts.approx_delivery_delays(spark, data_dir).collect()
        assert {row.host: row.n_lines for row in estimates} == {
            host: len(host_delays) for host, host_delays in delays.items()
        }
        for host, n, *quantiles in estimates:
            for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
                low = max(1, math.floor((probability - 0.005) * n))
                high = min(n, math.ceil((probability + 0.005) * n))
                assert delays[host][low - 1] <= estimate <= delays[host][high - 1]


def test_approx_similar_users_has_high_recall_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3_000, 10)).astype(np.float32)
    vectors[2_000:] = vectors[0]
    data = [*enumerate(vectors.tolist()), (-1, [0.0] * 10)]
    neighbours = approx_similar_users(
        create_small_table(spark, data, "user_id bigint, features array<float>")
    ).toPandas()

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    neighbours = neighbours.sort_values(
        ["user_id", "similarity", "other_user_id"], ascending=[True, False, True]
    )
    assert list(neighbours.neighbour_rank) == list(range(1, 11)) * len(vectors)
    assert min(neighbours.user_id.min(), neighbours.other_user_id.min()) == 0
    assert not neighbours.duplicated(["user_id", "other_user_id"]).any()
    assert np.allclose(
        neighbours.similarity, cosines[neighbours.user_id, neighbours.other_user_id]
    )
    assert (
        neighbours.similarity >= np.sort(cosines)[neighbours.user_id, -10] - 1e-9
    ).mean() > 0.9


def test_host_clusters_have_low_inertia_and_exact_centroid_distances(spark):
    data_dir = sample_dir("sf0.01")
    lines = pd.DataFrame(run_sql(f"SELECT host, {PROCESS} FROM host_logs", data_dir)[1])
    profiles = pd.crosstab(lines[0], lines[1], normalize="index")
    clusters = (
        hosts.host_clusters(spark, data_dir)
        .toPandas()
        .set_index("host")
        .loc[profiles.index]
    )
    centroids = profiles.groupby(clusters.cluster_id).transform("mean")
    assert set(clusters.cluster_id) <= set(range(8))
    assert clusters.n_lines.to_dict() == Counter(lines[0])
    assert np.allclose(
        clusters.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-7
    )
    assert (clusters.distance**2).sum() < 0.35 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_cluster_hosts_separates_hosts_with_high_process_cardinality(spark):
    lines_by_type = {
        host_type: [f"{host_type}{number}: up" for number in range(3_000)]
        for host_type in "xy"
    }
    logs = make_logs(
        spark,
        {
            f"{host_type}{number}": lines[number:]
            for host_type, lines in lines_by_type.items()
            for number in range(3)
        },
    )
    clusters = [
        cluster for _, cluster in rows(cluster_hosts(logs, k=2), "host", "cluster_id")
    ]
    assert clusters in ([0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0])


def test_cluster_hosts_with_fewer_distinct_profiles_than_clusters(spark):
    logs = make_logs(
        spark, {"a": ["x: 1", "y: 1"], "b": ["x: 1", "y: 1"] * 2, "c": [""]}
    )
    a, b, c = sorted(cluster_hosts(logs).collect())
    assert a.cluster_id == b.cluster_id != c.cluster_id
    assert a.distance == b.distance == c.distance == 0


def test_mine_log_templates_recovers_source_formats(spark):
    rng = random.Random(3)
    names = ["amy", "bob", "cy.lee", "dee", "zoë", "svc-fay", "gus", "hal"]
    formats = {
        "sshd[{n}]: let in {a} from 10.0.{n}.1": ("sshd", "let in <*> from <*>"),
        "su: (to {a}) {b} on tty{n}": ("su", "(to <*>) <*> on <*>"),
        "cron: ran /home/{a}/job in {n} ms": ("cron", "ran <*> in <*> ms"),
        "app: state follows: {dump}": ("app", "state follows: <*>"),
        "kernel: link is up": ("kernel", "link is up"),
        "kernel: link is down": ("kernel", "link is down"),
    }
    lines = {"a": [""], "b": []}
    expected = Counter({("a", "", ""): 1})
    for _ in range(400):
        host = rng.choice("ab")
        log_format = rng.choice(list(formats))
        dump = " ".join(
            "=".join(rng.sample(["up", "down", "link"], 2))
            for _ in range(rng.randint(8, 2_000))
        )
        message = log_format.format(
            a=rng.choice(names), b=rng.choice(names), n=rng.randrange(200), dump=dump
        )
        lines[host].append(f"Mar  1 08:00:00 {host} {message}")
        expected[(host, *formats[log_format])] += 1
    templates = mine_log_templates(make_logs(spark, lines))
    assert rows(templates, "host", "process", "template", "n_lines") == sorted(
        (*key, n) for key, n in expected.items()
    )
    assert templates.select("template_id").distinct().count() == len(formats) + 1


def test_template_counts_sum_to_line_counts(spark, awkward_dir):
    line_counts = (
        hosts.mine_log_templates(spark, awkward_dir).groupBy("host").sum("n_lines")
    )
    assert rows(line_counts) == sorted(
        run_sql("SELECT host, count(*) FROM host_logs GROUP BY host", awkward_dir)[1]
    )


@pytest.mark.parametrize(
    ("n_planted", "limits"), [(8, None), (8, "nothing_fits"), (0, None)]
)
def test_unusual_logins_flags_only_cross_team_logins(
    spark, request, tmp_path, n_planted, limits
):
    rng, session_counts = random.Random(4), []
    for number in range(400):
        user, team = f"u{number}", number % 4
        session_counts += [
            (f"team{team}-{host}", user, rng.randint(3, 30))
            for host in rng.sample(range(5), 3)
        ]
        session_counts.append(("gateway", user, 1))
    anomalies = {
        (f"team{(number + 1) % 4}-0", f"u{number}") for number in range(n_planted)
    }
    session_counts += [(*anomaly, 1) for anomaly in anomalies] + [
        ("attic", "hermit", 1)
    ]
    lines = defaultdict(list)
    for host, user, n_sessions in session_counts:
        lines[host] += [make_login_line(user)] * n_sessions
    make_logs(spark, lines).write.parquet(f"{tmp_path}/host_logs.parquet")
    if limits:
        request.getfixturevalue(limits)
    scored = sessions.unusual_logins(spark, str(tmp_path)).collect()
    assert sorted(
        (row.host, row.user_name, row.n_sessions) for row in scored
    ) == sorted(session_counts)
    assert {(row.host, row.user_name) for row in scored if row.unusual} == anomalies
