"""Full refresh pipeline, from raw lines to tested marts."""

from pyspark.sql import SparkSession

from tillroll.plans.history import run_setup
from tillroll.plans.models import CLEANED, RFM, build_models, check_models
from tillroll.sources.tables import Source
from tillroll.sources.versioned import CommitLog
from tillroll.sources.warehouse import Warehouse

STAGES = ("setup", "load", "models", "tests")


class RefreshPipeline:
    """Runs setup, warehouse load, models and tests in order, writing all output under ``folder``.

    Each stage is checkpointed only after it completes and before the next one starts, so no stage
    reads partially written output. Extra keyword arguments are passed to ``run_setup``.
    """

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, database: str, **setup
    ):
        self.warehouse = Warehouse(spark, database, f"{folder}/warehouse")
        self._progress = CommitLog(spark, f"{folder}/progress")
        cleaned_path = f"{folder}/{CLEANED}"
        rfm_path = f"{folder}/{RFM}"
        self._actions = {
            "setup": lambda: run_setup(spark, source, cleaned_path, rfm_path, **setup),
            "load": lambda: self.warehouse.load(
                [(cleaned_path, CLEANED), (rfm_path, RFM)]
            ),
            "models": lambda: build_models(self.warehouse),
            "tests": lambda: check_models(self.warehouse),
        }

    def run(self, run_id: str, through: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``through``, and return their names.

        Passing the latest run's ID resumes that run; any other ID starts from the first stage.
        """
        requested_stages = STAGES[: STAGES.index(through) + 1]
        if self._progress.read().get("run_id") != run_id:
            self._record(run_id, [])
        finished = self._progress.read()["finished"]
        pending_stages = [stage for stage in requested_stages if stage not in finished]
        for stage in pending_stages:
            self._actions[stage]()
            finished.append(stage)
            self._record(run_id, finished)
        return pending_stages

    def _record(self, run_id: str, finished: list[str]) -> None:
        self._progress.add(
            {"run_id": run_id, "finished": finished}, after=self._progress.version
        )
