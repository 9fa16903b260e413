"""Synthetic test logs for two hosts, small enough to verify expected results by hand."""

from pathlib import Path

NORTH_LINES = [
    "Feb 28 03:30:01 north systemd: Starting Session 1 of user achille.",
    "Feb 28 03:30:02 north systemd: Started Session 1 of user achille.",
    "Feb 28 03:30:03 north systemd: Starting Session 2 of user achille.",
    "Feb 28 03:30:04 north systemd: Starting Session 3 of user achilles.",
    "Feb 28 03:30:05 north systemd: Starting Session 4 of user root.",
    "Feb 28 03:30:06 north systemd: starting session 5 of user hector.",
    "Feb 28 03:30:07 north systemd[1]: Starting Session 6 of user achille.",
    "Feb 28 03:30:08 north su: (to root) achille on pts/0",
    "Feb 28 03:30:09 north sudo: achille : USER=root",
    "",
    "Feb 28 03:30:11 north kernel: I/O Error on sda",
    "Feb 28 03:30:12 north kernel: I/O Error on sda",
    "Feb 28 03:30:13 north named: error resolving north.example",
    "Feb 28 03:30:14 localhost mount: chroot ERROR",
]
SOUTH_LINES = [
    "Mar  1 08:00:01 south systemd: Starting Session 1 of user root.",
    "Mar  1 08:00:02 south systemd: Starting Session 2 of user hector.",
    "Mar  1 08:00:03 south systemd: Starting Session 3 of user Zeus.",
    "Mar  1 08:00:04 south systemd: Starting Session 4 of user paris.",
    "Mar  1 08:00:05 south su: (to root) hector for Zeus",
]
LINES_BY_HOST = {"north": NORTH_LINES, "south": SOUTH_LINES}


def make_login_line(user: str) -> str:
    """Return a session-start log line for ``user``."""
    return f"Mar  1 08:00:00 somewhere systemd: Starting Session 1 of user {user}."


def write_lines(path: Path, lines: list[str]) -> str:
    """Write ``lines`` to a text file, creating parent directories if needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_saved_lines(output_dir: Path, host: str) -> list[str]:
    """Read the lines in a host's output partition without Spark, in part-file order."""
    part_files = sorted((output_dir / f"host={host}").glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]
