import pytest

from martwright.llm import pii
from martwright.llm.pii_examples import generate_synthetic_sentences


@pytest.fixture(scope="session")
def span_model(spark):
    return pii.fit(generate_synthetic_sentences(spark))


@pytest.fixture
def fitted_once(span_model, monkeypatch):
    """Patch ``pii.fit`` to reuse the session's PII model, which does not depend on job input."""
    monkeypatch.setattr(pii, "fit", lambda _: span_model)
