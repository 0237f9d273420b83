import pytest


@pytest.fixture(scope="session")
def corpus(sample_fleet):
    """Path to a corpus of 1,000 labelled documents and 500 vectors."""
    return sample_fleet
