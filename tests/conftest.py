import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staycourse.domain import MODEL_FEATURES
from staycourse.modeling.baselines import train
from staycourse.modeling.risk_model import RiskModel
from staycourse.modeling.training import Experiment
from staycourse.plans.cohort import cohort
from staycourse.session import build_session
from staycourse.sources.tables import TableFolder
from tests.support import collect_by_key


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local SparkSession that retries failed tasks, as a cluster would."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a sample dataset of about 500 patients."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample dataset of about 5,000 patients, enough to train models."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def experiment(spark, medium_dir) -> Experiment:
    return Experiment.from_cohort(cohort(TableFolder(spark, medium_dir)))


@pytest.fixture(scope="session")
def model_dir(experiment, tmp_path_factory) -> str:
    """Path to the baseline random forest, trained on the medium dataset once per test session."""
    folder = str(tmp_path_factory.mktemp("model"))
    train(experiment, explainable=True).save(folder)
    return folder


@pytest.fixture(scope="session")
def model(spark, model_dir) -> RiskModel:
    return RiskModel.load(spark, model_dir)


@pytest.fixture(scope="session")
def facts(experiment):
    """Model feature values, keyed by treatment ID and then by feature name."""
    vectors = collect_by_key(experiment.rows, "treatment_id", "features")
    return {
        treatment_id: dict(zip(MODEL_FEATURES, vector))
        for treatment_id, vector in vectors.items()
    }
