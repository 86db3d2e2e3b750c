"""A plain-Python, row-by-row statement of the page rules, to check the Spark jobs."""

import datetime
import json
import re

PAGED = {"playlistItems", "playlists", "commentThreads"}
DIGITS = re.compile(r"[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT64_MAX = 2 ** 63 - 1


def parse_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def dedup(rows):
    """rows: dicts with the landed columns -> {page key: kept row with good, copies}."""
    groups = {}
    for r in rows:
        groups.setdefault((r["harvest_id"], r["resource"], r["request_key"], r["page_no"]),
                          []).append(r)
    out = {}
    for key, copies in groups.items():
        def rank(r):
            good = r["error"] is None and parse_object(r["body"]) is not None
            return (not good, r["fetched_at"], r["body"] is not None, r["body"] or "",
                    r["error"] is not None, r["error"] or "")
        best = min(copies, key=rank)
        good = best["error"] is None and parse_object(best["body"]) is not None
        body = parse_object(best["body"]) if good else None
        out[key] = dict(best, good=good, copies=len(copies), parsed=body)
    return out


def chains(pages):
    """Read pages of paged lists: {page key: ended_by}, plus the stop page per chain."""
    by_chain = {}
    for (h, res, k, p), row in pages.items():
        if res in PAGED and p >= 0:
            by_chain.setdefault((h, res, k), {})[p] = row
    read, stop = {}, {}
    for chain, ps in by_chain.items():
        p, ended = 0, None
        while True:
            row = ps.get(p)
            if row is None:
                ended = "missing" if p > 0 else "no_first_page"
                break
            if not row["good"]:
                ended = "failed" if p > 0 else "no_first_page"
                break
            read[chain + (p,)] = None
            if row["parsed"].get("nextPageToken") is None:
                ended = "complete"
                p += 1
                break
            p += 1
        stop[chain] = (p, ended)
        for q in range(p):
            if chain + (q,) in read:
                read[chain + (q,)] = ended
    return read, stop


def get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def text(v):
    """A JSON value read into a string field: strings as they are, others as JSON text."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def counter(v):
    t = text(v)
    if t is None or not DIGITS.fullmatch(t) or int(t) > INT64_MAX:
        return None
    return int(t)


def day(v):
    t = text(v)
    if t is None:
        return None
    d = t.split("T")[0]
    if not DATE.fullmatch(d):
        return None
    try:
        return datetime.date.fromisoformat(d)
    except ValueError:
        return None


def items(pages, resource, keys=None):
    for key, row in sorted(pages.items(), key=lambda kv: str(kv[0])):
        if key[1] != resource or not row["good"] or (keys is not None and key not in keys):
            continue
        for pos, item in enumerate(row["parsed"].get("items") or []):
            yield key, pos, (item if isinstance(item, dict) else {}), row


def extract(rows, limit=100):
    """Channels, upload ids, videos, comments and playlists, as sets of tuples."""
    pages = dedup(rows)
    read, _stop = chains(pages)
    channels, channel_items = set(), {}
    for (h, _r, k, p), pos, it, _row in items(pages, "channels"):
        vals = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "description"),
                get(it, "contentDetails", "relatedPlaylists", "uploads")]
        counts = [get(it, "statistics", f) for f in ("videoCount", "viewCount", "subscriberCount")]
        cid, uploads = text(vals[0]), text(vals[3])
        if cid is not None and uploads is not None:
            channel_items.setdefault((h, cid), []).append(((p, pos, k), uploads))
        if any(v is None for v in vals + counts):
            continue
        typed = [counter(c) for c in counts]
        if any(t is None for t in typed):
            continue
        channels.add((h, k, p, pos, cid, text(vals[1]), text(vals[2]), uploads, *typed))
    uploads_of = {key: min(v)[1] for key, v in channel_items.items()}
    lists = {}
    for key, pos, it, _row in items(pages, "playlistItems", read):
        lists.setdefault((key[0], key[2]), []).append((key[3], pos, text(get(
            it, "snippet", "resourceId", "videoId"))))
    upload_ids = set()
    for (h, cid), u in uploads_of.items():
        entries = sorted(lists.get((h, u), []))
        position = 0
        for _p, _pos, vid in entries:
            if vid is None:
                break
            upload_ids.add((h, cid, position, vid))
            position += 1
    listed = {(h, c, v) for h, c, _p, v in upload_ids}
    listed_videos = {(h, v) for h, _c, v in listed}
    videos = set()
    for (h, _r, k, p), pos, it, _row in items(pages, "videos"):
        req = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "description"),
               get(it, "snippet", "publishedAt"), get(it, "snippet", "thumbnails", "default", "url"),
               get(it, "statistics"), get(it, "contentDetails", "duration")]
        if any(v is None for v in req):
            continue
        d = day(req[3])
        stats = req[5] if isinstance(req[5], dict) else {}
        cs = []
        for f in ("viewCount", "likeCount", "favoriteCount", "commentCount"):
            raw = stats.get(f)
            cs.append(0 if raw is None else counter(raw))
        if d is None or any(c is None for c in cs):
            continue
        vid = text(req[0])
        if (h, k, vid) not in listed:
            continue
        tags = get(it, "snippet", "tags")
        tags = ",".join(text(t) for t in tags if t is not None) if isinstance(tags, list) else ""
        caption = text(get(it, "contentDetails", "caption"))
        videos.add((h, p, pos, vid, k, text(req[1]), text(req[2]), d, text(req[4]), tags, *cs,
                    text(req[6]), "" if caption is None else caption))
    comments = set()
    for (h, _r, k, p), pos, it, _row in items(pages, "commentThreads"):
        if p != 0 or pos >= limit or (h, k) not in listed_videos:
            continue
        top = get(it, "snippet", "topLevelComment")
        req = [get(top, "id"), get(top, "snippet", "authorDisplayName"),
               get(top, "snippet", "textOriginal"), get(top, "snippet", "publishedAt")]
        if any(v is None for v in req) or day(req[3]) is None:
            continue
        comments.add((h, pos, text(req[0]), k, text(req[1]), text(req[2]), day(req[3])))
    playlists = set()
    for (h, _r, k, p), pos, it, _row in items(pages, "playlists", read):
        req = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "channelId"),
               get(it, "snippet", "channelTitle"), get(it, "snippet", "publishedAt"),
               get(it, "contentDetails", "itemCount")]
        if any(v is None for v in req):
            continue
        d, n = day(req[4]), counter(req[5])
        if d is None or n is None:
            continue
        playlists.add((h, k, p, pos, text(req[0]), text(req[1]), text(req[2]), text(req[3]), d, n))
    return {"channels": channels, "upload_ids": upload_ids, "videos": videos,
            "comments": comments, "playlists": playlists, "pages": pages, "read": read}


def rejects(rows, limit=100):
    """Failed requests and dropped items, as (harvest, resource, key, page, pos, item_id, reason)."""
    pages = dedup(rows)
    read, stop = chains(pages)
    out = set()
    for (h, res, k, p), row in pages.items():
        if row["good"]:
            continue
        if res in ("channels", "videos") or (res == "commentThreads" and p == 0):
            out.add((h, res, k, p, None, None, "request_failed"))
    uploads = {}
    for (h, _r, k, p), pos, it, _row in items(pages, "channels"):
        cid = text(get(it, "id"))
        u = text(get(it, "contentDetails", "relatedPlaylists", "uploads"))
        if cid is not None and u is not None:
            uploads.setdefault((h, cid), []).append(((p, pos, k), u))
    lists = {(h, min(v)[1]) for (h, _c), v in uploads.items()}
    for (h, res, k), (p, ended) in stop.items():
        if res == "commentThreads" or (res == "playlistItems" and (h, k) not in lists):
            continue
        row = pages.get((h, res, k, p))
        if row is not None and not row["good"] and (ended == "failed" or p == 0):
            out.add((h, res, k, p, None, None, "request_failed"))

    def reason(required, parsed):
        if any(v is None for v in required):
            return "missing_field"
        if any(ok is None for ok in parsed):
            return "bad_value"
        return None

    for (h, res, k, p), pos, it, _row in items(pages, "channels"):
        counts = [get(it, "statistics", f) for f in ("videoCount", "viewCount", "subscriberCount")]
        req = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "description"),
               get(it, "contentDetails", "relatedPlaylists", "uploads"), *counts]
        r = reason(req, [counter(c) for c in counts])
        if r:
            out.add((h, res, k, p, pos, text(get(it, "id")), r))
    first_bad = {}
    for key, pos, it, _row in items(pages, "playlistItems", read):
        if text(get(it, "snippet", "resourceId", "videoId")) is None:
            chain = (key[0], key[2])
            first_bad[chain] = min(first_bad.get(chain, (key[3], pos)), (key[3], pos))
    for (h, k), (p, pos) in first_bad.items():
        if (h, k) in lists:
            out.add((h, "playlistItems", k, p, pos, None, "missing_field"))
    for (h, res, k, p), pos, it, _row in items(pages, "videos"):
        stats = get(it, "statistics")
        req = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "description"),
               get(it, "snippet", "publishedAt"), get(it, "snippet", "thumbnails", "default", "url"),
               stats, get(it, "contentDetails", "duration")]
        stats = stats if isinstance(stats, dict) else {}
        parsed = [day(req[3])] + [0 if stats.get(f) is None else counter(stats.get(f))
                                  for f in ("viewCount", "likeCount", "favoriteCount",
                                            "commentCount")]
        r = reason(req, parsed)
        if r:
            out.add((h, res, k, p, pos, text(get(it, "id")), r))
    for (h, res, k, p), pos, it, _row in items(pages, "commentThreads"):
        if p != 0 or pos >= limit:
            continue
        top = get(it, "snippet", "topLevelComment")
        req = [get(top, "id"), get(top, "snippet", "authorDisplayName"),
               get(top, "snippet", "textOriginal"), get(top, "snippet", "publishedAt")]
        r = reason(req, [day(req[3])])
        if r:
            out.add((h, res, k, p, pos, text(get(it, "id")), r))
    for (h, res, k, p), pos, it, _row in items(pages, "playlists", read):
        req = [get(it, "id"), get(it, "snippet", "title"), get(it, "snippet", "channelId"),
               get(it, "snippet", "channelTitle"), get(it, "snippet", "publishedAt"),
               get(it, "contentDetails", "itemCount")]
        r = reason(req, [day(req[4]), counter(req[5])])
        if r:
            out.add((h, res, k, p, pos, text(get(it, "id")), r))
    return out


TABLES = ["channels", "playlists", "videos", "video_comments"]
PARENT = {"playlists": "channels", "videos": "channels", "video_comments": "videos"}
REJECT_TABLE = {"channels": "channels", "playlists": "playlists", "playlistItems": "videos",
                "videos": "videos", "commentThreads": "video_comments"}


def load_rows(ex):
    """Per table: (harvest, order, key, parent, batch) of every extracted row."""
    owner = {}
    for h, c, _pos, v in ex["upload_ids"]:
        owner[(h, v)] = min(owner.get((h, v), c), c)
    return {
        "channels": [(r[0], (r[1], r[2], r[3]), r[4], None, "") for r in ex["channels"]],
        "playlists": [(r[0], (r[1], r[2], r[3]), r[4], r[6], r[1]) for r in ex["playlists"]],
        "videos": [(r[0], (r[4], r[1], r[2]), r[3], r[4], r[4]) for r in ex["videos"]],
        "video_comments": [(r[0], (r[3], r[1]), r[2], r[3], owner[(r[0], r[3])])
                           for r in ex["comments"]],
    }


def load(rows, stored_keys, policy="quarantine", limit=100):
    """Harvest by harvest, table by table, as the original loader ran; returns counts."""
    counts, stored = load_from(extract(rows, limit), stored_keys, policy,
                               rejects(rows, limit))
    return counts, stored


def load_from(ex, stored_keys, policy="quarantine", reject_rows=()):
    """The load of already extracted rows ``ex`` (see :func:`load`)."""
    table_rows = load_rows(ex)
    stored = {t: set(stored_keys[t]) for t in TABLES}
    harvests = sorted({k[0] for k in ex["pages"]})
    rej = {}
    for r in reject_rows:
        key = (r[0], REJECT_TABLE[r[1]])
        rej[key] = rej.get(key, 0) + 1
    counts = set()
    for h in harvests:
        for t in TABLES:
            mine = sorted((r for r in table_rows[t] if r[0] == h), key=lambda r: r[1])
            seen, outcome = set(), []
            for _h, _o, key, parent, batch in mine:
                if key is None:
                    o = "null_key"
                elif key in stored[t]:
                    o = "already_stored"
                elif key in seen:
                    o = "repeated_key"
                elif parent is not None and parent not in stored[PARENT[t]]:
                    o = "orphan"
                else:
                    o = "loaded"
                if key is not None:
                    seen.add(key)
                outcome.append((key, batch, o))
            if policy == "abort_batch":
                bad = {b for _k, b, o in outcome if o != "loaded"}
                outcome = [(k, b, "batch_aborted" if o == "loaded" and b in bad else o)
                           for k, b, o in outcome]
            loaded = [k for k, _b, o in outcome if o == "loaded"]
            stored[t] |= set(loaded)
            counts.add((h, t, len(outcome), len(loaded), len(outcome) - len(loaded),
                        rej.get((h, t), 0)))
    return counts, stored
