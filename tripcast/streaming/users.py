"""Streaming jobs for user signups and profile updates."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tripcast.models.destination import DestinationModel
from tripcast.models.labels import RANKING_COLUMNS
from tripcast.operators.cleaning import CREATED, FIRST_ACTIVE, calendar_features, clean
from tripcast.operators.features import join_activity, encode_activity, encode_users
from tripcast.operators.splits import pack_extra_columns
from tripcast.operators.updates import latest_versions
from tripcast.plans.features import summed
from tripcast.plans.training import train_model
from tripcast.schemas import LABEL
from tripcast.session import new_scratch_path
from tripcast.sources.inputs import Source, digest, fingerprint, read_table
from tripcast.sources.tables import Table
from tripcast.sources.versions import find_version
from tripcast.streaming.runtime import open_stream, run_for_each_batch, run_upsert_sink


def stream_user_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each user's latest record into `<output>/users`, cleaned and enriched with calendar features."""
    output = output or new_scratch_path(spark, "live-users")
    cleaned = clean(latest_versions(open_stream(spark, source, "user_updates", output)))
    calendar_columns = calendar_features()
    profile_columns = cleaned.drop(
        "updated_at", CREATED, FIRST_ACTIVE, LABEL, "malformed"
    ).columns
    return run_upsert_sink(
        cleaned.withColumns(calendar_columns).select(
            *profile_columns, *calendar_columns, LABEL
        ),
        output,
        "users",
        ["id"],
    )


def stream_score_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score new signups and append each user's top five destinations to `<output>/rankings`.

    The stream only runs inference. It uses the model saved at `model_path`, or else one trained in `output` beforehand.
    Activity features are precomputed in `<output>/activity`, in that model's feature layout, before the stream starts.
    """
    output = output or new_scratch_path(spark, "live-rankings")
    activity_table = Table(spark, f"{output}/activity", key=["id"], clustered=True)
    needs_training = not model_path and not find_version(spark, f"{output}/model")
    with (
        summed(read_table(spark, source, "sessions"))
        if needs_training
        else nullcontext()
    ) as training_activity:
        if needs_training:
            train_model(spark, source, output, activity=training_activity)
        model = DestinationModel.load(spark, model_path or f"{output}/model")
        if (
            activity_fingerprint := digest(
                fingerprint(spark, source, ["sessions"]), model.layout.features
            )
        ) not in activity_table.batches():
            with summed(
                training_activity or read_table(spark, source, "sessions")
            ) as activity_totals:
                activity_table.replace(
                    encode_activity(activity_totals, model.layout), activity_fingerprint
                )
    labelled_ids = Table(spark, f"{output}/labelled_ids", key=["id"], clustered=True)
    labelled_ids.replace_once(
        fingerprint(spark, source, ["train_users"]),
        lambda: read_table(spark, source, "train_users").select("id"),
    )
    rankings = Table(spark, f"{output}/rankings", key=["id"])

    def score_batch(signups: DataFrame, batch_id: int) -> None:
        # Read only the files that may contain the batch's IDs; a stream-static join would shuffle the full tables.
        new_users = pack_extra_columns(signups).join(
            labelled_ids.read_matching(signups), "id", "left_anti"
        )
        user_features = encode_users(new_users, model.layout, ["id"])
        rankings.add(
            model.rank(
                join_activity(user_features, activity_table.read_matching(signups))
            ),
            batch_id,
        )

    run_for_each_batch(
        open_stream(spark, source, "test_users", output, further=True),
        output,
        score_batch,
    )
    return rankings.read_or_empty(RANKING_COLUMNS)
