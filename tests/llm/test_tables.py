"""Test that materializing intermediate tables restores the Spark session config."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from tripgrid.llm import tables


def test_shuffle_cleanup_config_is_restored_after_last_concurrent_step(
    spark, configure, monkeypatch
):
    configure({tables._RELEASE_SHUFFLES: "false"})
    events_by_df = {spark.range(size): (Event(), Event()) for size in (1, 2)}

    def wait_for_release(df):
        started, released = events_by_df[df]
        started.set()
        released.wait(30)

    monkeypatch.setattr(tables, "materialize", wait_for_release)
    running_steps, config_values = [], []
    with ThreadPoolExecutor(2) as pool:
        for df, (started, released) in events_by_df.items():
            running_steps.append((pool.submit(tables.settle, df), released))
            started.wait(30)
        for future, released in running_steps:
            released.set()
            future.result()
            config_values.append(spark.conf.get(tables._RELEASE_SHUFFLES))
    assert config_values == ["true", "false"]
