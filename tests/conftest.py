from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.session import build_session
from stallbook.warehouse import Warehouse
from tests.helpers import enable_failure_injection, check_plans_on_write


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so JIT optimisation and file checksums only add overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:MetaspaceSize=400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "4",
            "spark.stallbook.storeBuckets": "2",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    with enable_failure_injection():
        yield session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def checked_plans(spark):
    with check_plans_on_write(spark):
        yield


@pytest.fixture(scope="module")
def ahead(request, spark):
    """Yield a function that submits `compute(case)` for all selected cases in a module.

    The cases run concurrently in a thread pool to keep Spark fully utilised.
    """
    with ThreadPoolExecutor(5) as pool:

        def submit_cases(compute, parameter="case"):
            selected_cases = [
                item.callspec.params[parameter]
                for item in request.session.items
                if item.module is request.module and parameter in item.fixturenames
            ]
            return {
                case: pool.submit(compute, case)
                for case in dict.fromkeys(selected_cases)
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if futures := pyfuncitem.funcargs.get("finished_side_by_side"):
        futures[pyfuncitem].result()
        return True
    return None
