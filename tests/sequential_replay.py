"""A plain-Python replay of feed files, one file at a time, used as the
reference for the Spark replay in tests. It favours obviousness over speed."""

from __future__ import annotations

from collections import defaultdict

MEASURES = (
    "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "total_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
)
SHARED = ("hospital_name", "address", "city", "state", "zip")
CAP_OWNED = SHARED + ("fips_code", "lat", "long")
RAT_OWNED = SHARED + ("county", "hospital_owner", "hospital_type", "ems_provided")
HOSP_VALUES = (
    "hospital_name", "address", "city", "state", "zip", "county", "fips_code", "lat", "long",
    "hospital_type", "hospital_owner", "ems_provided",
)


def _upsert(state, lines, key_of, owned, stored_before, blank, cells=None):
    """Apply valid lines of one file to ``state``; returns (changes, dups, superseded).
    With ``cells``, appends (key, column, old, new) for every value set or changed."""
    by_key = defaultdict(list)
    for line in lines:
        by_key[key_of(line)].append(line)
    changes, dups, superseded = {}, [], 0
    for key, group in by_key.items():
        group.sort(key=lambda r: r["line_no"])
        if key in stored_before:
            winner = group[-1]
            superseded += len(group) - 1
            old = state[key]
            new = dict(old)
            for c in owned:
                new[c] = winner[c]
            changes[key] = "unchanged" if all(old[c] == new[c] for c in owned) else "update"
            if cells is not None and changes[key] == "update":
                cells.extend((key, c, old[c], new[c]) for c in owned if old[c] != new[c])
            state[key] = new
        else:
            winner = group[0]
            dups.extend(group[1:])
            new = dict(blank)
            for c in owned:
                new[c] = winner[c]
            state[key] = new
            changes[key] = "insert"
            if cells is not None:
                cells.extend((key, c, None, new[c]) for c in owned if new[c] is not None)
    return changes, dups, superseded


def replay(hospitals, beds, quality, cap_lines, rat_lines, today):
    """Inputs: stored tables as dicts keyed by their primary key, typed lines as
    dicts. Returns final tables, rejects, per-file counts of each feed and
    every hospital cell set or changed, as (file, feed, action, key, column,
    old, new)."""
    H, B, Q = dict(hospitals), dict(beds), dict(quality)
    files = defaultdict(list)
    for line in cap_lines:
        files[(line["received_at"], line["source_file"], "capacity")].append(line)
    for line in rat_lines:
        files[(line["received_at"], line["source_file"], "rating")].append(line)
    rejects, summary, rating_summary = set(), {}, {}
    history = []
    for (_, name, feed) in sorted(files):
        lines = sorted(files[(_, name, feed)], key=lambda r: r["line_no"])

        def reject(line, table, reasons, key_stored):
            rejects.add((name, line["line_no"], table, line["hospital_pk"],
                         "update" if key_stored else "insert", tuple(sorted(set(reasons)))))

        if feed == "capacity":
            weeks = {l["collection_week"] for l in lines}
            gate = None not in weeks and len(weeks) == 1
            h_before = set(H)
            h_valid, h_rej = [], 0
            for l in lines:
                r = []
                if l["hospital_pk"] is None:
                    r.append("null_key")
                if l["zip"] is None:
                    r.append("type:zip" if "zip" in l["type_errors"] else "missing_zip")
                if "geocoded_hospital_address" in l["type_errors"]:
                    r.append("type:geocoded_hospital_address")
                if not gate:
                    r.append("mixed_file")
                if r:
                    reject(l, "hospitals", r, l["hospital_pk"] in h_before)
                else:
                    h_valid.append(l)
            blank = {c: None for c in HOSP_VALUES}
            cells = []
            h_changes, h_dups, h_sup = _upsert(H, h_valid, lambda l: l["hospital_pk"], CAP_OWNED, h_before, blank, cells)
            history.extend((name, "capacity", h_changes[k], k, c, o, n) for k, c, o, n in cells)
            for l in h_dups:
                reject(l, "hospitals", ["duplicate_key"], False)
            b_before = set(B)
            b_valid = []
            for l in lines:
                r = []
                if l["hospital_pk"] is None:
                    r.append("null_key")
                if l["collection_week"] is None and "collection_week" not in l["type_errors"]:
                    r.append("null_week")
                if l["collection_week"] is not None and l["collection_week"] > today:
                    r.append("future_week")
                for c in l["type_errors"]:
                    if c == "collection_week" or c in MEASURES:
                        r.append(f"type:{c}")
                for m in MEASURES:
                    if l[m] is not None and l[m] < 0:
                        r.append(f"negative:{m}")
                if not gate:
                    r.append("mixed_file")
                if l["hospital_pk"] is not None and l["hospital_pk"] not in H:
                    r.append("unknown_hospital")
                key = (l["hospital_pk"], l["collection_week"])
                if r:
                    reject(l, "hospital_beds", r, key in b_before)
                else:
                    b_valid.append(l)
            b_changes, b_dups, b_sup = _upsert(
                B, b_valid, lambda l: (l["hospital_pk"], l["collection_week"]), MEASURES, b_before, {}
            )
            for l in b_dups:
                reject(l, "hospital_beds", ["duplicate_key"], False)
            for table, ch, sup in (("hospitals", h_changes, h_sup), ("hospital_beds", b_changes, b_sup)):
                vals = list(ch.values())
                summary[(name, table)] = [vals.count("insert"), vals.count("update"), vals.count("unchanged"), sup, 0]
        else:
            h_before = set(H)
            h_valid = []
            for l in lines:
                r = []
                if l["hospital_pk"] is None:
                    r.append("null_key")
                if l["zip"] is None:
                    r.append("type:zip" if "zip" in l["type_errors"] else "missing_zip")
                if "ems_provided" in l["type_errors"]:
                    r.append("type:ems_provided")
                if r:
                    reject(l, "hospitals", r, l["hospital_pk"] in h_before)
                else:
                    h_valid.append(l)
            blank = {c: None for c in HOSP_VALUES}
            cells = []
            h_changes, h_dups, h_sup = _upsert(H, h_valid, lambda l: l["hospital_pk"], RAT_OWNED, h_before, blank, cells)
            history.extend((name, "rating", h_changes[k], k, c, o, n) for k, c, o, n in cells)
            for l in h_dups:
                reject(l, "hospitals", ["duplicate_key"], False)
            q_before = set(Q)
            q_valid = []
            for l in lines:
                if l["quality_rating"] is None and "quality_rating" not in l["type_errors"]:
                    continue
                r = []
                if l["hospital_pk"] is None:
                    r.append("null_key")
                if l["record_date"] is None and "record_date" not in l["type_errors"]:
                    r.append("null_date")
                if l["record_date"] is not None and l["record_date"] > today:
                    r.append("future_date")
                for c in l["type_errors"]:
                    if c in ("record_date", "quality_rating"):
                        r.append(f"type:{c}")
                if l["hospital_pk"] is not None and l["hospital_pk"] not in H:
                    r.append("unknown_hospital")
                key = (l["hospital_pk"], l["record_date"])
                if r:
                    reject(l, "hospital_quality", r, key in q_before)
                else:
                    q_valid.append(l)
            q_changes, q_dups, q_sup = _upsert(
                Q, q_valid, lambda l: (l["hospital_pk"], l["record_date"]), ("quality_rating",), q_before, {}
            )
            for l in q_dups:
                reject(l, "hospital_quality", ["duplicate_key"], False)
            for table, ch, sup in (("hospitals", h_changes, h_sup), ("hospital_quality", q_changes, q_sup)):
                vals = list(ch.values())
                rating_summary[(name, table)] = [vals.count("insert"), vals.count("update"), vals.count("unchanged"), sup, 0]
    for (name, _l, table, *_rest) in rejects:
        for counts in (summary, rating_summary):
            if (name, table) in counts:
                counts[(name, table)][4] += 1
    return H, B, Q, rejects, summary, rating_summary, history
