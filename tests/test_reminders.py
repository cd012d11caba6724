"""The reminder effect against a comparison of all pairs, and the worklist on made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from learnscope.plans import reminders
from learnscope.sources.schemas import SOURCE_SCHEMAS

START = datetime(2025, 3, 1)


def clock(hours):
    return (START + timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")


def table(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def compared(pairs):
    """The effect by comparing each reminded pair with every other pair; times in hours, None for never."""
    habit = {}
    for key, p in pairs.items():
        earlier = [q for k, q in pairs.items() if k[0] == key[0] and q["sent"] < p["sent"]]
        kept = [q for q in earlier if q["finished"] is not None and q["finished"] <= p["sent"]]
        habit[key] = Fraction(4 * len(kept) // len(earlier), 4) if earlier else None

    def waits(p, at):
        return all(p[c] is None or p[c] > at for c in ("finished", "closed"))

    out = defaultdict(lambda: [0, 0, 0, 0.0])
    for key, p in pairs.items():
        if p["reminded"] is None or not waits(p, p["reminded"]):
            continue
        delay, row = p["reminded"] - p["sent"], out[key[1]]
        peers = [q for k, q in pairs.items() if k[1] == key[1] and habit[k] == habit[key] and waits(q, q["sent"] + delay)
                 and (q["reminded"] is None or q["reminded"] > q["sent"] + delay)]
        row[0] += 1
        if peers:
            row[1] += 1
            row[2] += p["finished"] is not None and p["finished"] <= p["reminded"] + 168
            row[3] += sum(q["finished"] is not None and q["finished"] <= q["sent"] + delay + 168 for q in peers) / len(peers)
    return {a: (n, m, s / m if m else None, e / m if m else None) for a, (n, m, s, e) in out.items()}


def test_effect_equals_a_comparison_of_all_pairs(spark):
    random.seed(12)
    messages, video, pairs = [], [], {}
    for s in range(160):
        at, sent = 0, []
        for a in random.sample("ABCD", random.randint(1, 4)):
            at += random.choice([24, 48, 200, 300])
            sent.append((a, at))
        for (a, at), after in zip(sent, [t for _, t in sent[1:]] + [sent[-1][1] + 168]):
            reminded = at + random.choice([24, 30, 48, 72]) if random.random() < 0.5 else None
            finished = random.choice([None, at + random.randint(0, 250)])
            finished = finished if finished is not None and finished < after else None
            pairs[f"S{s}", a] = {"sent": at, "reminded": reminded, "finished": finished, "closed": after}
            messages += [(f"S{s}", a, clock(t), "outbound", "video_link", None) for t in (at, at, reminded) if t is not None]
            if finished is not None:
                video += [(f"S{s}", "any", clock(t), "video_completed", 95.0) for t in (finished, finished)]
    messages += [(None, "A", clock(1), "outbound", "video_link", None), ("S1", None, None, "outbound", "video_link", None)]
    found = reminders.matched_reminder_effect(table(spark, "bq_messages", messages), table(spark, "bq_video_events", video))
    expected = compared(pairs)
    assert {r.activity_id: tuple(r)[1:] for r in found.collect()} == {a: (n, m, pytest.approx(s), pytest.approx(e)) for a, (n, m, s, e) in expected.items()}
    assert all(m > 10 for _, m, _, _ in expected.values())


def test_matching_removes_a_difference_between_students(spark):
    """Diligent students finish soon whatever happens and only the others are reminded, which helps one in two of them."""
    messages, video = [], []
    for s in range(200):
        diligent, reminded = s % 2 == 0, s % 4 == 1
        messages += [(f"S{s}", "A", clock(0), "outbound", "video_link", None), (f"S{s}", "B", clock(100), "outbound", "video_link", None)]
        if diligent:
            video += [(f"S{s}", "A", clock(10), "video_completed", 99.0), (f"S{s}", "B", clock(110), "video_completed", 99.0)]
        if reminded:
            messages.append((f"S{s}", "B", clock(148), "outbound", "video_link", None))
            if s % 8 == 1:
                video.append((f"S{s}", "B", clock(150), "video_completed", 99.0))
    found = reminders.matched_reminder_effect(table(spark, "bq_messages", messages), table(spark, "bq_video_events", video)).collect()
    assert [tuple(r) for r in found] == [("B", 50, 50, 0.5, 0.0)]


def test_worklist(spark):
    def sent(student, activity, hours, kind):
        return student, activity, clock(hours), "outbound", kind, None

    messages = [sent("S1", "A", 0, "video_link"), sent("S1", "A", 0, "video_link"), sent("S1", "A", 5, "quiz_start_prompt"), sent("S1", "A", 90, "video_link"),
                sent("S2", "A", 0, "video_link"), sent("S2", "A", 1, "project_prompt"), sent("S3", "A", 0, "quiz_start_prompt"), sent("S4", "A", -200, "video_link"),
                sent("S5", "A", 0, "video_link"), sent("S5", "B", 20, "video_link"), sent(None, "A", 0, "video_link"), sent("S6", None, 0, "video_link"), sent("S7", "A", 49, "video_link")]
    video = [("S2", "A", clock(2), "video_completed", 95.0), ("S1", "A", clock(60), "video_completed", 95.0)]
    quiz = [("S3", "A", clock(3), "quiz", "completed", None, None), ("S1", "A", clock(6), "quiz", "completed", None, None)]
    found = reminders.reminder_worklist(table(spark, "bq_messages", messages), table(spark, "bq_video_events", video), table(spark, "bq_assessment_events", quiz), START + timedelta(hours=48))
    assert {tuple(r) for r in found.collect()} == {
        ("S1", "A", START, "video", 3, START + timedelta(hours=5)), ("S2", "A", START, "project", 2, START + timedelta(hours=1)),
        ("S5", "B", START + timedelta(hours=20), "video", 1, START + timedelta(hours=20))}
