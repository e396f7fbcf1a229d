"""Landing checked against a plain-Python reading of the same fetch log."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from matchlake import jobs
from matchlake.contract import CONTRACT_FIELDS, DECLARED_KINDS

KIND_OF = {"string": str, "array": list, "object": dict}


def canonical(value) -> str:
    def norm(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v

    return json.dumps(norm(value), sort_keys=True, ensure_ascii=False)


def is_valid(match) -> bool:
    return isinstance(match, dict) and all(
        isinstance(match.get(name), KIND_OF[DECLARED_KINDS[name]]) and not isinstance(match.get(name), bool)
        for name in CONTRACT_FIELDS
    )


def chosen_pages(folder: str, start: int = 20240101, end: int = 20240331) -> pd.DataFrame:
    log = pd.read_parquet(f"{folder}/day_payloads.parquet")
    ok = log[(log.http_status == 200) & log.d.between(start, end)]
    return ok.sort_values(["fetched_at", "fetch_id"]).groupby(["edition", "d"]).tail(1)


def usable_leagues(payload):
    try:
        page = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(page, dict) or not isinstance(page.get("events"), list):
        return None
    if not all(isinstance(league, list) for league in page["events"]):
        return None
    return page["events"]


def expected_matches(folder: str) -> Counter:
    out = Counter()
    for row in chosen_pages(folder).itertuples():
        leagues = usable_leagues(row.payload)
        for i, league in enumerate(leagues or []):
            for j, match in enumerate(league):
                out[(row.fetch_id, row.edition, row.d, i, j, canonical(match))] += 1
    return out


def expected_landed(folder: str, start: int = 20240101, end: int = 20240331) -> Counter:
    out = Counter()
    for row in chosen_pages(folder, start, end).itertuples():
        for league in usable_leagues(row.payload) or []:
            for match in league:
                if is_valid(match):
                    out[(row.d, canonical({k: match[k] for k in CONTRACT_FIELDS}))] += 1
    return out


def landed_bag(df) -> Counter:
    return Counter((r["d"], canonical(json.loads(r["record"]))) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_explode_matches(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(
        (r["fetch_id"], r["edition"], r["d"], r["league_index"], r["match_index"], canonical(json.loads(r["match"])))
        for r in jobs.explode_matches(spark, folder).collect()
    )
    assert got == expected_matches(folder)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_land_raw_days_matches_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    assert landed_bag(jobs.land_raw_days(spark, folder)) == expected_landed(folder)


def test_rejected_payloads_have_reasons(spark, odd):
    rejected = jobs.rejected_payloads(spark, odd).collect()
    unusable = [r for r in chosen_pages(odd).itertuples() if usable_leagues(r.payload) is None]
    assert sorted(r["fetch_id"] for r in rejected) == sorted(r.fetch_id for r in unusable)
    assert all(r["reason"] for r in rejected)


def test_project_contract_fields_keeps_nested_content(spark, small):
    listing = pd.read_parquet(f"{small}/result_lines.parquet").drop_duplicates(["file_name", "line_no"])
    want = Counter()
    for row in listing.itertuples():
        try:
            value = json.loads(row.line)
        except ValueError:
            continue
        if is_valid(value):
            want[(row.file_name, row.line_no, canonical({k: value[k] for k in CONTRACT_FIELDS}))] += 1
    got = Counter(
        (r["file_name"], r["line_no"], canonical(json.loads(r["record"])))
        for r in jobs.project_contract_fields(spark, small).collect()
    )
    assert got == want


def expected_day_counts(folder: str, start: int = 20240101, end: int = 20240331) -> dict:
    counts = {}

    def bump(d, i):
        counts.setdefault(d, [0, 0, 0, 0])[i] += 1

    for row in chosen_pages(folder, start, end).itertuples():
        leagues = usable_leagues(row.payload)
        if leagues is None:
            bump(row.d, 2)
            continue
        for league in leagues:
            for match in league:
                bump(row.d, 0 if is_valid(match) else 1)
    log = pd.read_parquet(f"{folder}/day_payloads.parquet")
    ranged = log[log.d.between(start, end)]
    answered = ranged.assign(ok=ranged.http_status == 200).groupby(["edition", "d"]).ok.any()
    for (_, d), ok in answered.items():
        if not ok:
            bump(d, 3)
    return counts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_landing_day_counts_match_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.landing_day_counts(spark, folder).collect()
    assert len(rows) == 91 and len({r["d"] for r in rows}) == 91
    got = {
        r["d"]: [r["n_landed"], r["n_quarantined_records"], r["n_rejected_payloads"], r["n_failed_editions"]]
        for r in rows
        if (r["n_landed"], r["n_quarantined_records"], r["n_rejected_payloads"], r["n_failed_editions"]) != (0, 0, 0, 0)
    }
    assert got == expected_day_counts(folder)
