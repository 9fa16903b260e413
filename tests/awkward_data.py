"""Generators for small edge-case test tables. All hosts, names and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOSTS = [
    "gate",
    "gate",
    "gate",
    "web-1",
    "web-12",
    "Web-1",
    "db.x+y",
    "a,b c",
    "007",
    "50%=[é]",
    "error",
]
USER_NAMES = [
    "root",
    "root",
    "achille",
    "achilles",
    "Achille",
    "adm",
    "ser",
    "0",
    "r-1",
    "amy",
    "amy.lee",
    "lee.amy",
    "Zed",
    "zoë",
    "\U0001d4b6b",
    "ａb",
    "user1",
    "img-user",
    "a.a",
    "two words",
    "$x",
    "su:",
    "bob",
    "cy",
    "dee",
    "eve",
]
FILE_NAMES = ["messages", "messages.1", "old log+1", "kept.gz"]
_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
_EDGE_CASE_TIMESTAMPS = [
    "Feb 30 10:00:00",
    "feb 28 10:00:00",
    "Mar 1 10:00:00 ",
    "Mar  1 24:00:00",
    "Mar  1 10:00:60",
    "Mar 00 10:00:00",
    "2024-03-01T10:00:00",
    "",
]
_START_TIMES = [
    datetime(2024, 2, 22, 9),
    datetime(2024, 2, 28, 23, 50),
    datetime(2024, 2, 29, 1),
    datetime(2024, 3, 3, 23, 55),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 45),
]
_CRASH_LOG_LINES = [
    "Mar 10 03:10:00 gate app: lost 192.0.2.7:443, 192.0.2.7. and [2001:DB8:0:0:1:0:0:0001]:80",
    "\tIOError: 2001:db8::1:0:0:1 via :: or 1::2:3:4:5:6:7, not 192.0.2.07, 1::2::3 or 1::2:3:4:5:6:7:8",
    "\N{IDEOGRAPHIC SPACE}",
    "  at 192.0.2.8",
]
_MALFORMED_RATING_LINES = [
    "",
    " \t\xa0",
    "1\t2",
    "1,2,3",
    "user\tproduct\trating",
    "1\t2\t4.0",
    "1\t\t3",
    "2147483648\t1\t1",
    "1\t2\t+-3",
    "1\t2\t٣",
    "1\t2\t3 4",
    "1\t2\t1e1",
    "99999999999999999999\t1\t1",
    "\t\t",
    "\t1\t2\t3",
    "1\t2\t\x013",
]

_SCHEMAS = {
    "host_logs": {
        "line_id": pa.int64(),
        "host": pa.string(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "line": pa.string(),
    },
    "log_sources": {"source_id": pa.int64(), "log_path": pa.string()},
    "rating_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "ratings": {
        "user_id": pa.int64(),
        "product_id": pa.int64(),
        "rating": pa.int32(),
        "rated_at": pa.timestamp("us"),
    },
    "user_factors": {"user_id": pa.int64(), "features": pa.list_(pa.float32())},
    "product_factors": {"product_id": pa.int64(), "features": pa.list_(pa.float32())},
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    records = [dict(zip(_SCHEMAS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(_SCHEMAS[table_name])), path)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows and return the data directory."""
    for table_name in _SCHEMAS:
        write_table(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write each table in random row order across three part files and return the data directory."""
    for table_name, rows in generate_edge_case_tables(seed).items():
        random.Random(seed).shuffle(rows)
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            write_table(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name. Log lines are in ``line_id`` order."""
    rng = random.Random(seed)
    user_ids = [-5, 0, 2**40, 2**40 + 2**32, 2**63 - 1, *range(1, 36)]
    product_ids = [-(2**63), 0, 2**33 + 1, *range(1, 28)]
    paths = [
        None,
        "",
        "/",
        "//",
        "gate",
        "/logs/gate/",
        "hdfs://name/logs/web-1//",
        "./quiet",
        " web-1",
        "a/007",
    ]
    return {
        "host_logs": _generate_log_rows(rng),
        "log_sources": list(enumerate(paths)),
        "rating_lines": _generate_rating_line_rows(rng),
        "ratings": _generate_rating_rows(rng, user_ids, product_ids),
        "user_factors": _generate_factor_rows(rng, [*user_ids[:3], *user_ids[8:], 999]),
        "product_factors": _generate_factor_rows(rng, [*product_ids[:-3], 999]),
    }


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    rows, line_id = [], -50
    for _ in range(2_500):
        line_id += rng.choice([1, 1, 1, 7, 2**40])
        if rows and rng.random() < 0.1:
            _, host, _, received_at, line = rng.choice(rows)
        else:
            host = rng.choice(HOSTS)
            event_time = rng.choice(_START_TIMES) + timedelta(
                seconds=20 * rng.randrange(60)
            )
            line = _generate_log_line(rng, host, event_time)
            received_at = event_time + timedelta(
                seconds=rng.choice([-1.5, 0.25, 3, 90_000]) * rng.random()
            )
        rows.append(
            (
                line_id,
                host,
                rng.choice(FILE_NAMES),
                None if rng.random() < 0.2 else received_at,
                line,
            )
        )
    crash_rows = [
        (line_id + offset, "gate", "messages", None, line)
        for offset, line in enumerate(_CRASH_LOG_LINES, start=2)
    ]
    return [*rows, (line_id + 1, "blank", "messages", None, ""), *crash_rows]


def _generate_log_line(rng: random.Random, host: str, event_time: datetime) -> str:
    user = rng.choice(USER_NAMES)
    other_user = rng.choice(USER_NAMES)
    session_no = rng.choice(["1", "2", "01", "9" * 25])
    chain_index = rng.randrange(30)
    group_prefix = f"g{chain_index % 4}-"
    start_msg = f"systemd: Starting Session {session_no} of user {user}."
    message = rng.choice(
        [
            start_msg,
            start_msg,
            rng.choice(
                [
                    start_msg.lower(),
                    start_msg.upper(),
                    start_msg[:-1],
                    start_msg + _WHITESPACE_CHARS,
                    f"{start_msg} error",
                ]
            ),
            f"systemd-logind: Removed session {session_no}.",
            f"systemd-logind: Removed session {session_no}. {rng.choice(['', start_msg, 'systemd: starting session x'])}",
            f"systemd[1]: Starting Session {session_no} of USER {user}.",
            f"su: (to {other_user}) {user} on pts/1 for {rng.choice(USER_NAMES)}",
            f"su: {rng.choice(['', '', 'REFUSED '])}(to {f'n{chain_index - 1}' if chain_index else 'root'}) n{chain_index} on pts/1",
            f"{rng.choice(['su[3]:', 'su:'])} (to {group_prefix}{rng.randrange(9)}) {group_prefix}{chain_index % 9} on pts/2",
            f"sudo: {user}{rng.choice(' .-_=é7📈²')}{other_user} : USER=root chroot a.a.a root_backup",
            f"kernel: I/O Error on sd{rng.choice('ab')}{rng.randrange(3)}",
            f"app[{rng.choice(['7', '0012', '1234567890', ''])}]: terror at {host} or {host}{host}",
            f"{rng.choice(['x]y', 'İd', ''])}: ERROR {event_time.day > 3 and user or ''} \x85 \"quoted\" \\",
        ]
    )
    day = rng.choice([f"{event_time.day:2}", f"{event_time.day:02}"])
    timestamp = (
        rng.choice(_EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.08
        else f"{event_time:%b} {day} {event_time:%H:%M:%S}"
    )
    line = (
        f"{timestamp} {rng.choice([host] * 8 + ['localhost', host.upper()])} {message}"
    )
    return rng.choice([line] * 20 + ["", " ", line[: rng.randrange(len(line))]])


def _generate_rating_line_rows(rng: random.Random) -> list[tuple]:
    templates = [
        "{}\t{}\t{}",
        "{}\t{}\t{}\tnote\t",
        " {}\xa0\t+{}\t\N{IDEOGRAPHIC SPACE}{} ",
        "000000000000{}\t{}\t-{}",
    ]
    rows = [(1, "clean.tsv", "2147483647\t-2147483648\t5")]
    for line_id in range(10, 1_500, 3):
        file_name = rng.choice(["clean.tsv", "dirty 1.tsv", "dirty-2.tsv"])
        line = rng.choice(templates).format(
            rng.randrange(40), rng.randrange(12), rng.randrange(1, 6)
        )
        is_malformed = file_name != "clean.tsv" and rng.random() < 0.3
        rows.append(
            (
                line_id,
                file_name,
                rng.choice(_MALFORMED_RATING_LINES) if is_malformed else line,
            )
        )
    return rows


def _generate_rating_rows(
    rng: random.Random, user_ids: list[int], product_ids: list[int]
) -> list[tuple]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def random_time() -> datetime:
        return datetime(2024, 2, 18) + timedelta(hours=12 * rng.randrange(14))

    random_rows = [
        (
            maybe_null(rng.choice(user_ids)),
            maybe_null(rng.choice(product_ids)),
            maybe_null(rng.randint(-1, 5)),
            maybe_null(random_time()),
        )
        for _ in range(700)
    ]
    all_product_rows = [
        (10, product_id, 4, random_time()) for product_id in product_ids
    ]
    return random_rows + all_product_rows + [(11, 1, 5, datetime(2024, 2, 23))] * 60


def _generate_factor_rows(rng: random.Random, ids: list[int]) -> list[tuple]:
    def random_vector() -> list[float]:
        return [rng.randint(-128, 256) / 256 for _ in range(10)]

    shared_vector = random_vector()
    return [
        (
            key,
            rng.choice(
                [
                    random_vector(),
                    random_vector(),
                    random_vector(),
                    shared_vector,
                    shared_vector,
                    [0.0] * 10,
                ]
            ),
        )
        for key in ids
    ]
