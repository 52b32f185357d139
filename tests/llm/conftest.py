import pytest

from matchloom.llm.exchange import deal


@pytest.fixture
def seats_of(monkeypatch):
    """Spy on an operator module's shard assignment, listing the number of rows sent for comparison per call."""

    def install_spy(module):
        row_counts = []

        def assign_shards_spy(df, *args):
            row_counts.append(df.count())
            return deal(df, *args)

        monkeypatch.setattr(module, "deal", assign_shards_spy)
        return row_counts

    return install_spy
