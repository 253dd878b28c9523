import random

from plaudit.llm.line_dedup import dedup_lines
from tests.helpers import assert_rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    assert_runs_no_python,
    make_df_with_extra_columns,
)


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[index].strip() for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


def test_removes_duplicate_lines_and_handles_edge_cases(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\r\n  b\n\nc\nd\ny", "x\ny", [(1, 6)]),
        (3, "a\nb\nz\nb\nc", "a\nb\nz\nb\nc", []),
        (4, "a\nb\nc", "", [(0, 3)]),
        (5, "p\nq\nr\n-\np\nq\nr\n+\nb\nc\nd\n", "p\nq\nr\n-\n+\n", [(4, 7), (8, 11)]),
        (6, None, None, []),
        (7, "", "", []),
        (8, "\n\n\n\n\n\n", "\n\n\n\n\n\n", []),
        (9, "k\nl\nm", "k\nl\nm", []),
        (9, "k\nl\nm", "k\nl\nm", []),
        (None, "k\nl\nm\nn", "n", [(0, 3)]),
    ]
    deduped_df = dedup_lines(
        make_df_with_extra_columns(spark, [case[:2] for case in cases])
    )
    rows = deduped_df.orderBy(deduped_df.doc_id.asc_nulls_last()).collect()
    assert [(row.doc_id, row.text, row.removed) for row in rows] == [
        (case[0], *case[2:]) for case in cases
    ]
    assert [row.n_lines for row in rows] == [4, 7, 5, 3, 12, 0, 1, 7, 3, 3, 4]
    assert_extra_columns_preserved(rows)
    assert_runs_no_python(deduped_df)


def test_random_and_long_texts_match_reference_implementation(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(rng.choices([*"abcdefg", "", " a"], k=rng.randrange(14))))
        for doc_id in range(200)
    ]
    rows.append((200, "\n".join(str(rng.randrange(60)) for _ in range(60_000))))
    assert_rows(
        dedup_lines(make_df_with_extra_columns(spark, rows)).select(
            "doc_id", "text", "n_removed"
        ),
        reference_line_dedup(rows),
    )
