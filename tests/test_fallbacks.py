"""Paths taken when a side is too large to broadcast or inline give the
same answers as the broadcast paths."""

from moodgrid import session
from moodgrid.operators import matching
from moodgrid.sources import tables

from .conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_shuffle_join_matches_broadcast_join(spark, monkeypatch):
    folder = data_dir("sf0.001")
    posts, cat = tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder)
    cols = ["post_id", "ingested_at", "asset", "match_kind", "n_topic_hits"]
    small = _rows(matching.tag_asset_posts(posts, cat), cols)
    monkeypatch.setattr(matching, "checked_broadcast",
                        lambda df, limit=0: session.checked_broadcast(df, limit=0))
    large = _rows(matching.tag_asset_posts(posts, cat), cols)
    assert small == large and small


def test_row_id_regrouping_matches_inline_lookup(spark, monkeypatch):
    folder = data_dir("sf0.001")
    posts = tables.scan_posts(spark, folder).select("post_id", "ingested_at", "__time", "topics", "top_keywords")
    cat = tables.asset_catalog(spark, folder)
    cols = ["post_id", "ingested_at", "assets"]
    inline = _rows(matching.with_matched_assets(posts, cat), cols)
    monkeypatch.setattr(matching, "INLINE_ELEMENT_LIMIT", 0)
    grouped = _rows(matching.with_matched_assets(posts, cat), cols)
    assert inline == grouped
