"""Feed snapshots parsed as they are stored, numbered in feed order across batches.

An article's ``seq`` depends on how many articles the earlier snapshots of
its feed hold, and those snapshots may arrive later.  Per feed, state keeps
the next snapshot number expected, the running article count, and the
parsed snapshots that arrived ahead of a gap; a snapshot is emitted once all
earlier ones are in, so an emitted ``seq`` is final.  A snapshot that was never
stored would hold back all later ones: a marker at the end of a feed releases
them, numbered as if the missing ones held no article.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rentlens.sources.pages import ARTICLE_FIELDS

OUTPUT_COLUMNS = ["kind", "run_id", "group_id", "snapshot_no", "seq", "captured_at"] + ARTICLE_FIELDS
OUTPUT_SCHEMA = ("kind string, run_id string, group_id string, snapshot_no int, seq bigint, "
                 "captured_at timestamp_ntz, post_id string, author string, shared_author string, "
                 "date_label string, content string, post_link string")
END_OF_FEED = -1  # the snapshot number of the marker
STATE_SCHEMA = "next_snapshot long, articles_before long, pending string"


def _plain(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v.item() if hasattr(v, "item") else v


def _numberer(key, batches, state):
    run_id, group_id = key
    if state.exists:
        nxt, before, pending = state.get[0], state.get[1], json.loads(state.get[2])
    else:
        nxt, before, pending = 0, 0, {}
    out, closed = [], False
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            snap = int(rec["snapshot_no"])
            closed |= snap == END_OF_FEED
            if snap < nxt:
                continue
            page = pending.setdefault(str(snap), {"n": None, "captured_at": None, "articles": []})
            if pd.isna(rec["pos"]):
                if page["n"] is None and int(rec["n_articles"]) == 0:
                    out.append({"kind": "empty_snapshot", "run_id": run_id, "group_id": group_id,
                                "snapshot_no": snap, "seq": None, "captured_at": _plain(rec["captured_at"]),
                                **{f: None for f in ARTICLE_FIELDS}})
                page["n"] = int(rec["n_articles"])
                page["captured_at"] = _plain(rec["captured_at"])
            else:
                page["articles"].append([int(rec["pos"])] + [_plain(rec[f]) for f in ARTICLE_FIELDS])
    for snap in sorted(map(int, pending)):
        if snap > nxt and not closed:
            break
        page = pending.pop(str(snap))
        seen = set()
        for art in sorted(page["articles"], key=lambda a: a[0]):
            if art[0] in seen:
                continue
            seen.add(art[0])
            out.append({"kind": "article", "run_id": run_id, "group_id": group_id, "snapshot_no": snap,
                        "seq": before + art[0], "captured_at": page["captured_at"],
                        **dict(zip(ARTICLE_FIELDS, art[1:]))})
        before += page["n"]
        nxt = snap + 1
    state.update((nxt, before, json.dumps(pending, ensure_ascii=False)))
    if out:
        frame = pd.DataFrame(out, columns=OUTPUT_COLUMNS)
        frame["captured_at"] = pd.to_datetime(frame["captured_at"])
        yield frame


def number_snapshot_stream(parsed: DataFrame) -> DataFrame:
    """Parsed page and article rows -> numbered articles and empty-snapshot rows."""
    return (parsed.groupBy("run_id", "group_id")
            .applyInPandasWithState(_numberer, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
