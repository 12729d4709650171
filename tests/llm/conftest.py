import io
import re
from contextlib import redirect_stdout

import pytest

from touchline.llm import simhash
from touchline.llm.corpus import written


@pytest.fixture
def simhash_joins(monkeypatch) -> list[tuple[str, str]]:
    """Capture join strategies and join keys from the physical plan of each materialized SimHash step."""
    joins = []

    def capture_joins_and_materialize(df):
        with redirect_stdout(io.StringIO()) as plan:
            df.explain()
        joins.extend(re.findall(r"(\w+Join) \[(.*?)\]", plan.getvalue()))
        return written(df)

    monkeypatch.setattr(simhash, "written", capture_joins_and_materialize)
    return joins
