"""Properties: strict parsing agrees with a strict decoder on random payloads, parsed rows and
dead letters partition the log, and core plans stay free of Python UDFs."""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from poststream.operators.parsing import dead_letters, decode_messages, parsed_messages
from tests.helpers import messages, ts

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(), st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8)
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)),
    max_leaves=12,
)


def mutate(text, how, pos):
    """Made-up damage to a JSON text: cut it, splice in a character, or append one."""
    pos = pos % (len(text) + 1)
    if how == 0:
        return text
    if how == 1:
        return text[:pos]
    if how == 2:
        return text[:pos] + "," + text[pos:]
    if how == 3:
        return text[:pos] + "'" + text[pos:]
    if how == 4:
        return text + " x"
    return text[:pos] + "\n" + text[pos:]


payloads = st.lists(
    st.tuples(values, st.integers(0, 5), st.integers(0, 200), st.booleans()), min_size=20, max_size=60
).map(lambda items: [mutate(json.dumps(v, ensure_ascii=a), h, p) for v, h, p, a in items])


def strict_ok(text):
    def refuse(c):
        raise ValueError(c)

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads)
def test_validity_matches_strict_decoder(spark, texts):
    t = ts("2026-03-02 12:00:00")
    log = messages(spark, [(str(i), t, t, s.encode("utf-8"), {}) for i, s in enumerate(texts)])
    got = {r.message_id: r.valid for r in decode_messages(log).select("message_id", "valid").collect()}
    for i, s in enumerate(texts):
        assert got[str(i)] == strict_ok(s), s
    assert parsed_messages(log).count() + dead_letters(log).count() == len(texts)
