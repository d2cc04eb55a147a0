"""A synthetic dataset of worst-case inputs: nulls, duplicates, ties, hot keys, cycles and unusual strings."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from runcast.sources.schemas import PROFILE_ATTRIBUTES, PROJECT_ATTRIBUTES
from tests.building import run, make_tool_usage, write_tables

PROJECT_IDS = [f"10000{i}" for i in range(8)] + ["000000", "𝒳𝒳1234", "123"]
ALIASES = [
    "Apollo7",
    "gemini",
    "a.b",
    "a",
    "100001",
    "100002.x",
    "ÉCLAIR_1",
    "padded ",
    "shared_name",
    "",
    None,
]
USERS = [f"user{i}" for i in range(14)] + ["Not_mentioned", "", "Üser", "𝒳"]
QUEUES = (
    ["shortq"] * 5
    + ["mediumq"] * 4
    + ["batchq"] * 3
    + ["longq", "Shortq", "interq", "spotq"]
)
TOOLS = {
    "lint": "rules",
    "tin": "corners",
    "spi ce": "netlist",
    "": "blank",
    "None": "nothing",
    "量子": "𝒳𝒴",
}
SITES = [
    ("Port", "North", "Asia/Kathmandu"),
    ("Port", "South", "Australia/Adelaide"),
    ("Hill", "North", "Mars/Base"),
]
START_DATE = date(2024, 1, 1)


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    """Write the edge-case dataset and return its directory."""
    rng = random.Random(seed)
    runs, usage = _generate_runs_and_usage(rng)
    alias_pairs = [(rng.choice(PROJECT_IDS), alias) for alias in ALIASES * 2]
    return write_tables(
        folder,
        job_runs=_add_nulls_and_duplicates(
            rng, runs, filled=("row_sha2", "year", "month", "day"), copies_of_first=400
        ),
        tool_usage=_add_nulls_and_duplicates(rng, usage, filled=("year", "month")),
        project_aliases=_add_nulls_and_duplicates(
            rng,
            [
                {"project_id": project_id, "alias": alias}
                for project_id, alias in alias_pairs
            ],
        ),
        project_registry=[
            {"project_id": rng.choice([*PROJECT_IDS, None]), "registered_name": name}
            for name in [*ALIASES, " \t", "\n", " Spaced Name "]
        ],
        projects=_generate_projects(rng),
        project_plan=_add_nulls_and_duplicates(
            rng, _generate_plan(rng), null_share=0.15
        ),
        milestone_map=[
            {"milestone_code": code, "milestone_code_mapping": stage}
            for code, stage in zip(
                ["M0", "M1", "M1", "G0", "G0", "M2", None, ""],
                [*"abbac", None, "d", ""],
            )
        ],
        user_allocations=_add_nulls_and_duplicates(
            rng, _generate_allocations(rng), null_share=0.2
        ),
        user_snapshots=_generate_snapshots(rng),
        city_zones=[
            {"city": city, "country": country, "timezone": timezone}
            for city, country, timezone in SITES
        ],
    )


def _add_nulls_and_duplicates(
    rng, rows, filled=(), null_share=0.015, copies_of_first=0
):
    rows_with_nulls = [
        {
            name: value if name in filled or rng.random() > null_share else None
            for name, value in row.items()
        }
        for row in rows
    ]
    rows_with_duplicates = (
        rows_with_nulls
        + rng.choices(rows_with_nulls, k=len(rows_with_nulls) // 10)
        + rows_with_nulls[:1] * copies_of_first
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_runs_and_usage(rng):
    project_names = (
        PROJECT_IDS * 4
        + [alias and alias.lower() for alias in ALIASES]
        + ["Apollo7", "apollo7.x", " gemini", "100003.a.b"]
    )
    runs, usage = [], []
    for run_index in range(3000):
        day = rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5])
        start = datetime(2024, 1, day) + timedelta(minutes=20 * rng.randrange(72))
        if rng.random() < 0.15:
            start -= timedelta(days=rng.randrange(14))
        seconds = rng.choice(
            [0, 60, 60, -5, 2419200, 2419201] + [rng.randrange(9000) for _ in range(40)]
        )
        tools = rng.sample(sorted(TOOLS), rng.choice([1, 1, 2]))
        noise_tokens = rng.choices(
            ["x1y2", "m²x", "cafés", "rules_more", "ruleset", "'a\nb'", "٣ab٣", "Ⅻv"],
            k=2,
        )
        is_hot_key = rng.random() < 0.33
        descriptions = [
            "hot~job" if is_hot_key else "adhoc",
            f"shared~{run_index % 40}",
        ] + [f"~{run_index}"] * 9
        row = run(
            day,
            seconds,
            row_sha2=f"{rng.getrandbits(256):064x}",
            project_name=PROJECT_IDS[0] if is_hot_key else rng.choice(project_names),
            user_name=USERS[0] if is_hot_key else rng.choice(USERS),
            user_group=rng.choice(["analog", "digital", "a=b"]),
            cluster_name=rng.choice(["east", "west"] * 10 + ["lab"]),
            queue_name=rng.choice(QUEUES),
            job_description=rng.choice(descriptions),
            job_name=rng.choice(["DCV1", "dcv1"] + [f"{tools[0]}job"] * 20),
            job_cmd=" ".join(
                [*(TOOLS[tool] for tool in tools if rng.random() < 0.9), *noise_tokens]
            ),
            job_exit_status=rng.choice(["DONE"] * 30 + ["EXIT", "done"]),
            submit_time_gmt=start
            - timedelta(seconds=rng.choice([0, 0, 1200, 0.25, -30])),
            start_time=start - timedelta(hours=6),
            start_time_gmt=start,
            finish_time_gmt=(
                datetime(1970, 1, 1)
                if rng.random() < 0.02
                else start + timedelta(seconds=seconds)
            ),
            mem_req=rng.choice([1024.0, 4096.0, 0.0, math.nan]),
            num_slots=rng.choice([1, 2, 8]),
        )
        runs.append(row)
        if rng.random() < 0.85:
            usage += [
                make_tool_usage(row, f"{rng.choice(['acme', ''])}-{tool}-1.0")
                for tool in tools
            ]
            usage.append(
                {
                    **make_tool_usage(row, rng.choice(["standalone", "acme-rare"])),
                    "month": rng.choice([1, 2, 2]),
                }
            )
    return runs, usage


def _generate_projects(rng):
    return [
        {
            **{
                name: rng.choice(["one", "two", "Two", "", None])
                for name in PROJECT_ATTRIBUTES
            },
            "project_id": project_id,
            "version_code": version,
            "pf_product_group_name": rng.choice(
                ["radio"] * 5 + ["The Archive", "the archive", None]
            ),
            "start_date": START_DATE,
            "finish_date": rng.choice(
                [None, *(START_DATE + timedelta(days) for days in (6, 7, 13, -13, -6))]
            ),
        }
        for project_id in PROJECT_IDS
        for version in ("Published", "Draft")
    ]


def _generate_plan(rng):
    codes = ["M0", "M1", "M2", "M3", "G0", ""]
    return [
        {
            "project_id": rng.choice(PROJECT_IDS[:6]),
            "version_code": rng.choice(["Published"] * 4 + ["Draft"]),
            "design_revision_code": rng.choice(["A0", "B0"]),
            "milestone_code": rng.choice(codes),
            "phase_gate_milestone_code": rng.choice(codes),
            "actual_date": START_DATE + timedelta(rng.randrange(6)),
            "forecast_date": START_DATE + timedelta(rng.randrange(-4, 6)),
        }
        for _ in range(160)
    ]


def _generate_allocations(rng):
    skills = ["rf", "RF", "a, b", "", "null"]
    return [
        {
            "user_name": rng.choice(USERS[:12]),
            "job_classification": rng.choice("AB"),
            "skills": skill,
        }
        for skill in rng.choices(skills, k=40)
    ]


def _generate_snapshots(rng):
    rows = []
    for ingestion_time in (
        datetime(2023, 12, 25),
        datetime(2024, 1, 2),
        datetime(2024, 1, 3, 8),
    ):
        for user in [USERS[0], *rng.sample(USERS[1:], 14)]:
            city, country, _ = rng.choice(
                [*SITES, *SITES[:2], ("Port", None, None), (None, "North", None)]
            )
            rows.append(
                {
                    **{
                        name: rng.choice(["one", "two", None])
                        for name in PROFILE_ATTRIBUTES
                    },
                    "user_name": user,
                    "city": city,
                    "country": country,
                    "directmanagerid": rng.choice([*USERS, None]),
                    "ingestion_time": ingestion_time,
                }
            )
    return rows
