"""Decoding rules, session KPIs and roll-up flag rules on small made-up inputs."""

from __future__ import annotations

import json

from sessionkit.operators import decode, rollup, sessions

from .helpers import event_json, messages_df, ts

# Payloads below are made up for the test; most are deliberately broken.
VALID = '{"user_id":7,"action":"login","event_time_raw":"2025-07-24T12:01:00.000","device":"phone"}'


def _variant(**change):
    body = json.loads(VALID)
    for k, v in change.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()

CASES = [
    (_variant(extra=1), None),
    (_variant(user_id="7"), None),
    (_variant(action=_DROP), None),
    (_variant(action=5), None),
    (_variant(user_id=_DROP), "no_user"),
    (_variant(user_id="z"), "no_user"),
    (_variant(user_id=3000000000), "no_user"),
    (_variant(user_id=12.5), "no_user"),
    (_variant(user_id=" 7"), "no_user"),
    (_variant(user_id=None), "no_user"),
    (_variant(device=_DROP), "no_device"),
    (_variant(device=None), "no_device"),
    (_variant(device=3), "no_device"),
    (_variant(event_time_raw=_DROP), "no_event_time"),
    (_variant(event_time_raw="2025-07-24T12:01:00"), "no_event_time"),
    (_variant(event_time_raw="2025-07-24T12:01:00.000Z"), "no_event_time"),
    (_variant(event_time_raw="2025-07-24T12:01:00.000000"), "no_event_time"),
    (_variant(event_time_raw="2025-07-24 12:01:00.000"), "no_event_time"),
    (_variant(event_time_raw="2025-02-30T12:01:00.000"), "no_event_time"),
    ('{"user_id":7,"action":"login"', "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[1, 2]", "malformed"),
    (VALID + " trailing", "malformed"),
    ("  " + VALID + "\n", None),
    (None, "malformed"),
]


def test_reasons_follow_the_first_broken_rule(spark):
    df = messages_df(spark, [v for v, _ in CASES])
    got = {r["msg_offset"]: r["reason"] for r in decode.classify_messages(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [r for _, r in CASES]


def test_valid_and_rejected_hold_every_record_once(spark):
    df = messages_df(spark, [v for v, _ in CASES])
    valid = {r["msg_offset"] for r in decode.decode_messages(df).collect()}
    rejected = {r["msg_offset"] for r in decode.quarantine_messages(df).collect()}
    assert valid.isdisjoint(rejected) and valid | rejected == set(range(len(CASES)))


def test_strings_keep_their_exact_characters(spark):
    # made-up device spellings: escaped non-ASCII, raw UTF-8, outer spaces
    values = [
        event_json(1, " search", "2026-03-02T00:00:01.000", "Lumière Tab"),
        event_json(1, "LOGIN", "2026-03-02T00:00:02.000", "Lumière Tab", spaced=False),
        event_json(1, "", "2026-03-02T00:00:03.000", "  slate  air "),
    ]
    rows = decode.decode_messages(messages_df(spark, values)).orderBy("msg_offset").collect()
    assert [r["action"] for r in rows] == [" search", "LOGIN", ""]
    assert [r["device"] for r in rows] == ["Lumière Tab", "Lumière Tab", "  slate  air "]
    assert rows[0]["event_time"] == ts("2026-03-02 00:00:01")


# Golden input, made up for the test: user, action, time on 2025-07-24, device;
# a None action is a null.
GOLDEN = [
    (123, "login", "12:01:00.000", "iPhone"),
    (123, "search", "12:01:30.000", "iPhone"),
    (123, "view_product", "12:02:00.000", "iPhone"),
    (123, "add_to_cart", "12:03:00.000", "iPhone"),
    (123, "logout", "12:04:00.000", "iPhone"),
    (1, "purchase", "12:04:59.999", "phone"),
    (1, "purchase", "12:05:00.000", "phone"),
    (2, "purchase", "12:11:00.000", "phone"),
    (2, "purchase", "12:12:00.000", "phone"),
    (2, "purchase", "12:13:00.000", "Tablet"),
    (3, "login", "12:29:59.999", "phone"),
    (3, "login", "12:30:00.000", "phone"),
    (4, None, "12:01:00.000", "phone"),
    (4, "LOGIN", "12:06:00.000", "phone"),
    (4, "LOGIN", "12:06:00.000", "phone"),
    (5, "login", "12:00:00.000", "phone"),
    (5, "login", "12:20:00.000", "phone"),
]


def _golden_sessions(spark):
    values = [event_json(u, a, f"2025-07-24T{t}", d) for u, a, t, d in GOLDEN]
    return sessions.sessionize(decode.decode_messages(messages_df(spark, values)))


def test_golden_sessions(spark):
    got = sorted(
        (r["user_id"], r["session_id"], r["session_start"].strftime("%H:%M"), r["device"],
         r["did_login"], r["did_purchase"], r["total_actions"], r["session_duration"],
         int((r["session_end"] - r["session_start"]).total_seconds()))
        for r in _golden_sessions(spark).collect()
    )
    expected = sorted(
        (u, f"{u}_20250724{s.replace(':', '')}00", s, d, login, purchase, n, "5 MINUTE", 300)
        for u, s, d, login, purchase, n in [
            (123, "12:00", "iPhone", True, False, 5),
            (1, "12:00", "phone", False, True, 1),
            (1, "12:05", "phone", False, True, 1),
            (2, "12:10", "phone", False, True, 2),
            (2, "12:10", "Tablet", False, True, 1),
            (3, "12:25", "phone", True, False, 1),
            (3, "12:30", "phone", True, False, 1),
            (4, "12:00", "phone", False, False, 1),
            (4, "12:05", "phone", False, False, 2),
            (5, "12:00", "phone", True, False, 1),
            (5, "12:20", "phone", True, False, 1),
        ]
    )
    assert got == expected


def test_golden_rollup_under_both_flag_rules(spark):
    sess = _golden_sessions(spark)
    expected = {
        (123, "12:00"): ('{"iPhone":5}', 5, ("No", "Yes"), ("No", "Yes")),
        (1, "12:00"): ('{"phone":2}', 2, ("Yes", "No"), ("No", "No")),
        (2, "12:00"): ('{"Tablet":1,"phone":2}', 3, ("Yes", "No"), ("Yes", "No")),
        (3, "12:00"): ('{"phone":1}', 1, ("No", "Yes"), ("No", "Yes")),
        (3, "12:30"): ('{"phone":1}', 1, ("No", "Yes"), ("No", "Yes")),
        (4, "12:00"): ('{"phone":3}', 3, ("No", "No"), ("No", "No")),
        (5, "12:00"): ('{"phone":2}', 2, ("No", "Yes"), ("No", "No")),
    }
    for rule, pick in (("any", 2), ("exactly_one", 3)):
        rows = rollup.user_rollup(sess, rule).collect()
        got = {
            (r["user_id"], r["window_start"].strftime("%H:%M")): (
                r["action_made_from_each_device"], r["actions"], (r["any_purchase"], r["any_login"])
            )
            for r in rows
        }
        assert got == {k: (v[0], v[1], v[pick]) for k, v in expected.items()}


def test_extra_fields_count_each_message_once(spark):
    from sessionkit.operators import topic_health

    # Made-up payloads: a repeated name, a nested name, trailing text, an array.
    values = [
        '{"user_id": 1, "app_ver": "1", "app_ver": "2"}',
        '{"user_id": 1, "ctx": {"inner": 1}}',
        '{"user_id": 1, "late": 1} trailing',
        '[{"listed": 1}]',
        '{"user_id": 1, "app_ver": "3"}',
    ]
    got = {r["field"]: r["messages"] for r in topic_health.payload_extra_fields(messages_df(spark, values)).collect()}
    assert got == {"app_ver": 2, "ctx": 1}


def test_only_whole_json_objects_are_events(spark):
    from sessionkit.operators.decode import decode_messages

    # Made-up payloads: text after a complete object, and names that repeat.
    event = '{"user_id": 1, "action": "login", "event_time_raw": "2026-03-02T00:00:00.000", "device": "d"}'
    broken = [event + "}", event + event, event + " x}", event + "," + event, event + "]", "[" + event]
    repeated = event.replace("}", ', "ctx": {"a": 1, "a": 2}, "action": "search"}')
    assert decode_messages(messages_df(spark, broken)).count() == 0
    assert [r["action"] for r in decode_messages(messages_df(spark, [event, repeated])).collect()] == ["login", "search"]
