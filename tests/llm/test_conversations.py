import heapq
import random
import re

from clickcast.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def plain(turns):
    """Counts, cost, audit and repaired turns of one conversation given in order,
    by trying edits from the cheapest and then the least audit on."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, out = heapq.heappop(heap)
        if at == len(turns) and GOOD.fullmatch(initials):
            break
        # what may follow depends on the last two initials only
        state = (at, initials[-1:], len(initials) > 0)
        if (state, audit) in done or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        done.add((state, audit))
        for role in ("user", "assistant"):
            if audit[-2:] != "II":
                heapq.heappush(heap, (cost + 3, audit + "I", at, initials + role[0], (*out, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, initials, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, initials + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, initials + new[0], (*out, (new, text))))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(out)


def made_up(n, seed):
    """Short conversations made up for the test, with every kind of fault."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", " \t", "", "Why?\n", "Fine. ", "ends . no"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return {c: [(t, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Text {t}.")
                for t in range(draw.randint(1, 6))] for c in range(n)}


def test_repairs_match_search_over_all_edits(spark):
    made = made_up(300, 1)
    made[1000] = [(None, "user", "Hi."), (None, None, None), (5, "assistant", "Hello."), (5, "assistant", "Hello."), (9, "user", "Bye.")]
    rows = [(c, *t, "x", 1) for c, turns in made.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string, place int").coalesce(1)
    report, turns = conversations.repaired_conversations(df)
    found = {r.conv_id: tuple(r)[2:] for r in report.collect()}
    repaired = {c: [] for c in made}
    for r in turns.orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    for c, given in made.items():
        want, out = plain([(r or "", t or "") for _, r, t in given])
        assert found[c] == want, given
        assert repaired[c] == out
    assert {r.conv_id: r.gaps for r in report.collect()}[1000] == 3


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, turns = conversations.repaired_conversations(df)
    assert report.count() == turns.count() == 0


def test_long_conversation_is_cut_and_put_together(spark):
    rows = spark.range(40_000).selectExpr("id % 2 * 7 AS conv_id", "id div 2 AS turn",
                                          "IF(id div 2 % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    report, turns = conversations.repaired_conversations(rows.repartition(7))
    assert [(r.gaps, r.cost, r.audit) for r in report.collect()] == [(0, 0, "K" * 20_000)] * 2
    assert turns.where("text <> concat(place * 2 + conv_id div 7, '.')").count() == 0
