from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.repair import reassemble

WIDTH = 5
FIELD = st.text(alphabet="abcxyz; ", max_size=4)


@st.composite
def broken_files(draw):
    """Records of WIDTH fields, some cut into two or three lines before their last
    separator, with the file's expected records in order."""
    records = draw(st.lists(st.lists(FIELD, min_size=WIDTH, max_size=WIDTH), min_size=1, max_size=12))
    lines, expected = [], []
    for fields in records:
        text = '"'.join(fields)
        expected.append(text)
        last_sep = text.rindex('"')
        pieces = draw(st.integers(min_value=1, max_value=3))
        if pieces == 1 or last_sep < 1:
            lines.append(text)
            continue
        cuts = sorted(set(draw(st.lists(st.integers(min_value=1, max_value=last_sep),
                                        min_size=pieces - 1, max_size=pieces - 1))))
        bounds = [0, *cuts, len(text)]
        lines += [text[a:b] for a, b in zip(bounds, bounds[1:])]
    chunk = draw(st.integers(min_value=1, max_value=8))
    return lines, expected, chunk


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=broken_files())
def test_cut_records_are_restored(spark, case):
    lines, expected, chunk = case
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    out = reassemble(df, width=WIDTH, chunk_rows=chunk).orderBy("line_no").collect()
    assert [r.value for r in out] == expected
    assert all(r.is_record for r in out)
    assert sum(r.n_lines for r in out) == len(lines)
