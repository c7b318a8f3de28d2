import pytest
from tokenizers import Tokenizer

from dossier.llm import bloom
from dossier.llm.queries import tokenizer_file


@pytest.fixture
def everything_is_large(nothing_is_small, monkeypatch):
    """Disable broadcast joins and limit Bloom filters to a single page."""
    monkeypatch.setattr(bloom, "MAX_WORDS", bloom.PAGE_WORDS)


@pytest.fixture(params=["small", "large"])
def either_way(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("everything_is_large")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())
