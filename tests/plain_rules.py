"""The booking rules written as plain Python loops over rows.

These are deliberately naive, one-row-at-a-time statements of the rules,
used only to check the Spark jobs on small data.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
TEMPLATE = ["09:00", "10:00", "11:00", "13:00", "14:00", "15:00", "16:00", "17:00", "18:00", "19:00"]
DEFAULT_ZONE = "America/Sao_Paulo"


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def clean(x):
    if x is None:
        return ""
    return x.replace("<", "").replace(">", "").strip(WS)


def collapse(x):
    return re.sub(f"[{re.escape(WS)}]+", " ", clean(x))


def mask(phone):
    digits = "".join(ch for ch in (phone or "") if "0" <= ch <= "9")
    a, b, c = digits[:2], digits[2:7], digits[7:11]
    if b == "":
        return a
    return f"({a}) {b}" + (f"-{c}" if c else "")


def label_minutes(label):
    if label is None:
        return 0.0
    head = label.split(" ")[0]
    if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", head):
        return float(head)
    return 0.0


def minute_of(slot):
    if slot is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", slot)
    return int(m.group(1)) * 60 + int(m.group(2)) if m else None


def local(instant: dt.datetime, zone: str | None) -> dt.datetime:
    return instant.astimezone(ZoneInfo(zone or DEFAULT_ZONE))


def open_days(today: dt.date) -> list[dt.date]:
    days = [today + dt.timedelta(days=k) for k in range(20)]
    return [d for d in days if d.weekday() not in (6, 0)]


def blank(x):
    return x is None or x == ""


def catalog(data_dir: str) -> list[dict]:
    businesses = load(data_dir, "businesses")
    known = {b["business_id"] for b in businesses}
    services = [s for s in load(data_dir, "services") if s["is_active"] is True and s["business_id"] in known]
    seeds = sorted(load(data_dir, "seed_services"), key=lambda z: (z["seed_pos"], z["seed_id"]))
    out = []
    by_business: dict[int, list[dict]] = {}
    for s in services:
        by_business.setdefault(s["business_id"], []).append(s)
    for b in businesses:
        rows = by_business.get(b["business_id"], [])
        if rows:
            def key(s):
                return (s["sort_order"] is None, s["sort_order"] or 0, s["title"] is None,
                        (s["title"] or "").encode("utf-8"), s["service_id"])
            for pos, s in enumerate(sorted(rows, key=key), start=1):
                seed = next((z for z in seeds if z["seed_id"] == s["service_id"]
                             or (s["title"] is not None and z["title"] == s["title"])), None) or {}
                live_m = s["duration_minutes"]
                if live_m is None or live_m == 0:
                    m = label_minutes(seed.get("duration")) if seed.get("duration") is not None else 0.0
                else:
                    m = float(live_m)
                if m > 0:
                    text = str(int(m)) if m == math.floor(m) else repr(m)
                    duration = f"{text} min"
                elif not blank(seed.get("duration")):
                    duration = seed["duration"]
                else:
                    duration = "Consulte"
                price = s["price"] if s["price"] is not None else (seed.get("price") if seed.get("price") is not None else 0)
                out.append(dict(
                    business_id=b["business_id"], service_id=s["service_id"], pos=pos, title=s["title"],
                    price=price, duration=duration,
                    description=s["description"] if not blank(s["description"]) else (
                        seed.get("description") if not blank(seed.get("description")) else ""),
                    category=s["category"] if not blank(s["category"]) else (
                        seed.get("category") if not blank(seed.get("category")) else "Serviços"),
                    icon=seed.get("icon") if not blank(seed.get("icon")) else "sparkles",
                    popular=seed.get("popular") is True,
                    media=seed.get("media") if seed.get("media") is not None else [],
                    from_seed=False,
                ))
        else:
            for z in seeds:
                out.append(dict(
                    business_id=b["business_id"], service_id=z["seed_id"], pos=z["seed_pos"] + 1, title=z["title"],
                    price=z["price"], duration=z["duration"], description=z["description"], category=z["category"],
                    icon=z["icon"] if z["icon"] is not None else "star", popular=z["popular"], media=z["media"],
                    from_seed=True,
                ))
    return out


def current_bookings(data_dir: str) -> list[dict]:
    latest: dict[int, dict] = {}
    for row in load(data_dir, "bookings"):
        have = latest.get(row["booking_id"])
        if have is None or row["updated_at"] > have["updated_at"]:
            latest[row["booking_id"]] = row
    return list(latest.values())


def holds(data_dir: str) -> dict[int, int]:
    return {b["business_id"]: (b["pending_hold_minutes"] or 15) for b in load(data_dir, "businesses")}


def blocks_at(booking: dict, at: dt.datetime, hold: int) -> bool:
    if booking["status"] == "confirmed":
        return True
    return booking["status"] == "pending" and at < booking["created_at"] + dt.timedelta(minutes=hold)


def interval(booking: dict):
    start = minute_of(booking["slot_time"])
    if start is None:
        return None
    length = booking["duration_minutes"] if booking["duration_minutes"] not in (None, 0) else 1
    return start, min(start + length, 1440)


def free_slots(data_dir: str, as_of: dt.datetime) -> set[tuple]:
    businesses = {b["business_id"]: b for b in load(data_dir, "businesses")}
    hold = holds(data_dir)
    blocking: dict[tuple, list[tuple]] = {}
    for bk in current_bookings(data_dir):
        if blocks_at(bk, as_of, hold.get(bk["business_id"], 15)):
            iv = interval(bk)
            if iv is not None:
                blocking.setdefault((bk["business_id"], bk["booking_date"]), []).append(iv)
    out = set()
    for entry in catalog(data_dir):
        b = businesses[entry["business_id"]]
        now = local(as_of, b["timezone"])
        need = label_minutes(entry["duration"])
        need = need if need > 0 else 1.0
        for day in open_days(now.date()):
            for slot in TEMPLATE:
                s = minute_of(slot)
                if day == now.date() and s <= now.hour * 60 + now.minute:
                    continue
                clash = any(a < s + need and e > s for a, e in blocking.get((b["business_id"], day), []))
                if not clash:
                    out.add((b["business_id"], entry["service_id"], day, slot))
    return out


def outcomes(data_dir: str) -> dict[int, dict]:
    """Every distinct request's status, following the intake rules one request at a time."""
    businesses = {b["business_id"]: b for b in load(data_dir, "businesses")}
    hold = holds(data_dir)
    entries = {(c["business_id"], c["service_id"]): c for c in catalog(data_dir)}
    requests = {}
    for r in load(data_dir, "booking_requests"):
        requests.setdefault(r["request_id"], r)
    result = {}
    valid = {}
    for r in requests.values():
        sel = r["service_id"] is not None and r["booking_date"] is not None and not blank(r["slot_time"])
        valid[r["request_id"]] = sel and clean(r["customer_name"]) != "" and len(mask(r["customer_phone"])) >= 14
    by_session: dict[int, list[dict]] = {}
    for r in requests.values():
        by_session.setdefault(r["session_id"], []).append(r)
    kept = []
    for rows in by_session.values():
        lock_end, forever = None, False
        for r in sorted(rows, key=lambda x: (x["submitted_at"], x["request_id"])):
            complete = r["service_id"] is not None and r["booking_date"] is not None and not blank(r["slot_time"])
            if not complete:
                result[r["request_id"]] = "incomplete"
            elif forever or (lock_end is not None and r["submitted_at"] < lock_end):
                result[r["request_id"]] = "in_flight"
            else:
                if valid[r["request_id"]]:
                    lock_end, forever = r["finished_at"], r["finished_at"] is None
                    kept.append(r)
                else:
                    result[r["request_id"]] = "invalid"
    resolved = []
    for r in kept:
        entry = entries.get((r["business_id"], r["service_id"]))
        b = businesses.get(r["business_id"])
        if entry is None or b is None:
            result[r["request_id"]] = "unavailable"
            continue
        today = local(r["submitted_at"], b["timezone"]).date()
        if r["booking_date"] not in open_days(today):
            result[r["request_id"]] = "unavailable"
            continue
        resolved.append((r, entry, b))
    current = current_bookings(data_dir)
    day_bookings: dict[tuple, list[dict]] = {}
    for bk in current:
        day_bookings.setdefault((bk["business_id"], bk["booking_date"]), []).append(bk)
    by_day: dict[tuple, list] = {}
    for item in resolved:
        r = item[0]
        by_day.setdefault((r["business_id"], r["booking_date"]), []).append(item)
    for key, items in by_day.items():
        taken: list[tuple] = []
        for r, entry, b in sorted(items, key=lambda x: (x[0]["submitted_at"], x[0]["request_id"])):
            minutes = label_minutes(entry["duration"])
            need = minutes if minutes > 0 else 1.0
            s = minute_of(r["slot_time"]) if r["slot_time"] in TEMPLATE else None
            ok = s is not None
            if ok:
                now = local(r["submitted_at"], b["timezone"])
                if r["booking_date"] == now.date() and s <= now.hour * 60 + now.minute:
                    ok = False
            if ok:
                for bk in day_bookings.get(key, []):
                    iv = interval(bk)
                    if iv is None or bk["created_at"] > r["submitted_at"]:
                        continue
                    if blocks_at(bk, r["submitted_at"], hold.get(bk["business_id"], 15)):
                        if iv[0] < s + need and iv[1] > s:
                            ok = False
                            break
            if ok and any(a < s + need and s < e for a, e in taken):
                ok = False
            if ok:
                taken.append((s, s + need))
                result[r["request_id"]] = "admitted"
            else:
                result[r["request_id"]] = "conflict"
    return result


def session_states(data_dir: str) -> dict[int, dict]:
    """Final state of every session, applying its events one by one in (ts, event_id) order."""
    businesses = {b["business_id"]: b for b in load(data_dir, "businesses")}
    services = {(c["business_id"], c["service_id"]) for c in catalog(data_dir)}
    events = {}
    for e in load(data_dir, "session_events"):
        events.setdefault(e["event_id"], e)
    by_session: dict[int, list[dict]] = {}
    for e in events.values():
        by_session.setdefault(e["session_id"], []).append(e)
    out = {}
    for sid, rows in by_session.items():
        rows.sort(key=lambda e: (e["ts"], e["event_id"]))
        zone = businesses.get(rows[0]["business_id"], {}).get("timezone")
        days = open_days(local(rows[0]["ts"], zone).date())
        st = dict(step="0", category="Todos", service_id=None, booking_date=None, slot_time=None)
        for e in rows:
            a, arg = e["action"], e["arg"]
            if a == "set_category" and not blank(arg):
                st["category"] = arg
            elif a == "select_service":
                if arg is not None and re.fullmatch(r"-?[0-9]+", arg) and (e["business_id"], int(arg)) in services \
                        and str(int(arg)) == arg:
                    st.update(service_id=int(arg), booking_date=None, slot_time=None, step="service-details")
            elif a == "select_date":
                if arg is not None and re.fullmatch(r"[0-9]+", arg) and int(arg) < len(days):
                    st.update(booking_date=days[int(arg)], slot_time=None)
            elif a == "select_time" and not blank(arg):
                st["slot_time"] = arg
            elif a == "go_to_step" and not blank(arg):
                st["step"] = arg
            elif a == "booking_succeeded":
                st["step"] = "3"
            elif a == "booking_conflicted":
                st.update(slot_time=None, step="1")
            elif a == "reset":
                st = dict(step="0", category="Todos", service_id=None, booking_date=None, slot_time=None)
        st["n_events"] = len(rows)
        out[sid] = st
    return out


def review_feed(data_dir: str, as_of: dt.datetime, k: int = 29) -> list[dict]:
    """Each business's published review feed, one review at a time."""
    businesses = load(data_dir, "businesses")
    titles = {s["service_id"]: s["title"] for s in load(data_dir, "services")}
    seeds = sorted(load(data_dir, "seed_reviews"), key=lambda z: z["pos"])
    approved: dict[int, list[dict]] = {}
    for r in load(data_dir, "reviews"):
        if r["status"] == "approved":
            approved.setdefault(r["business_id"], []).append(r)
    out = []
    for b in businesses:
        rows = approved.get(b["business_id"], [])
        if rows:
            def key(r):
                featured = {None: 0, True: 1, False: 2}[r["is_featured"]]
                created = r["created_at"]
                return (featured, created is not None, -(created.timestamp() if created else 0), r["review_id"])
            for pos, r in enumerate(sorted(rows, key=key)[:k], start=1):
                title = titles.get(r["service_id"]) if r["service_id"] is not None else None
                title = title if title is not None else ""
                if r["created_at"] is None:
                    label = "recentemente"
                else:
                    days = max(math.floor((as_of - r["created_at"]).total_seconds() / 86400), 0)
                    if days == 0:
                        label = "hoje"
                    elif days == 1:
                        label = "ontem"
                    elif days < 30:
                        label = f"há {days} dias"
                    elif days < 365:
                        label = "há 1 mês" if days // 30 == 1 else f"há {days // 30} meses"
                    else:
                        label = "há 1 ano" if days // 365 == 1 else f"há {days // 365} anos"
                out.append(dict(
                    business_id=b["business_id"], pos=pos, review_id=r["review_id"],
                    name="Cliente" if blank(r["public_name"]) else clean(r["public_name"]),
                    meta=title if title != "" else "Avaliação verificada", time=label,
                    rating=5 if r["rating"] in (None, 0) else r["rating"],
                    text="Avaliação 5 estrelas sem comentário público." if blank(r["comment"]) else clean(r["comment"]),
                    owner_reply=clean(r["admin_reply"]), from_seed=False,
                ))
        else:
            for z in seeds:
                out.append(dict(business_id=b["business_id"], pos=z["pos"] + 1, review_id=None, name=z["name"],
                                meta=z["meta"], time=z["time"], rating=z["rating"], text=z["text"],
                                owner_reply=z["owner_reply"], from_seed=True))
    return out


def session_flags(data_dir: str) -> dict[int, dict]:
    """Per session: its business and whether a service, date and time selection took effect, and success."""
    businesses = {b["business_id"]: b for b in load(data_dir, "businesses")}
    services = {(c["business_id"], c["service_id"]) for c in catalog(data_dir)}
    events = {}
    for e in load(data_dir, "session_events"):
        events.setdefault(e["event_id"], e)
    by_session: dict[int, list[dict]] = {}
    for e in events.values():
        by_session.setdefault(e["session_id"], []).append(e)
    out = {}
    for sid, rows in by_session.items():
        rows.sort(key=lambda e: (e["ts"], e["event_id"]))
        zone = businesses.get(rows[0]["business_id"], {}).get("timezone")
        days = open_days(local(rows[0]["ts"], zone).date())
        flags = dict(business_id=min(e["business_id"] for e in rows), s=False, d=False, t=False, ok=False)
        for e in rows:
            a, arg = e["action"], e["arg"]
            if a == "select_service" and arg is not None and re.fullmatch(r"-?[0-9]+", arg) \
                    and str(int(arg)) == arg and (e["business_id"], int(arg)) in services:
                flags["s"] = True
            elif a == "select_date" and arg is not None and re.fullmatch(r"[0-9]+", arg) and int(arg) < len(days):
                flags["d"] = True
            elif a == "select_time" and not blank(arg):
                flags["t"] = True
            elif a == "booking_succeeded":
                flags["ok"] = True
        out[sid] = flags
    return out
