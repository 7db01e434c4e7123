"""Tests for the CLI that runs a single corpus query."""

import pyarrow.parquet as pq
import pytest

from reprobe.llm.__main__ import main
from tests.llm.corpus import generate_text, make_documents_table, write_corpus
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_writes_output_and_refuses_to_overwrite(tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents_table(
            [generate_text(1), "All rights reserved.", None]
        ),
    )
    output = f"{tmp_path}/found"
    main(["license_matches", data_dir, output])
    with pytest.raises(SystemExit, match="2"):
        main(["shard_assignment", data_dir, output])
    assert collect_sorted_rows(pq.read_table(output), "doc_id", "n_matches") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("query", ["license_matches", "no_such_query"])
def test_rejects_missing_data_and_unknown_queries(tmp_path, query):
    with pytest.raises(SystemExit, match="2"):
        main([query, f"{tmp_path}/nowhere", f"{tmp_path}/found"])
    assert not any(tmp_path.iterdir())
