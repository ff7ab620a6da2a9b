"""Draft lookups and scripts with a chat model and persist its replies."""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.operators.prompts import (
    PROMPT_VERSION,
    batch_requests,
    instructions_for,
    build_lookup_requests,
    build_script_requests,
)
from tallybox.operators.replies import ORIGIN, filter_complete_replies
from tallybox.scratch import Scratch
from tallybox.sources.chat import ChatModel, call_model
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import NAME


@dataclass(frozen=True)
class SqlDrafter:
    """Sends batched requests to ``model`` and appends each prompt and reply to the ``replies`` table.

    That table has the columns of ``model_replies``, so its statements can be audited, run and
    published. At most ``lanes`` model calls run concurrently. Replies are persisted roughly every
    ``entries_per_round`` entries, so an interruption loses little work. A rerun requests only the
    equations that are new or whose reply did not contain one statement per entry.
    """

    model: ChatModel
    replies: StoredTable
    lanes: int = 8
    max_entries: int = 8
    max_characters: int = 32_000
    entries_per_round: int = 10_000

    def draft_lookups(self, current_equations: DataFrame) -> None:
        """Request a mapping lookup for each aggregate."""
        self._ask(build_lookup_requests(current_equations))

    def draft_scripts(self, current_equations: DataFrame, mapping: DataFrame) -> None:
        """Request a script for each aggregate, using the instructions for its category."""
        self._ask(build_script_requests(current_equations, mapping))

    def _ask(self, requests: DataFrame) -> None:
        if self.replies.exists():
            completed = filter_complete_replies(self.replies.read()).select(
                "stage", F.inline("entries")
            )
            requests = requests.join(
                completed, ["stage", NAME, "equation"], "left_anti"
            )
        with Scratch(self.replies.spark, "requests") as scratch:
            requests = scratch.store(requests)
            n_rounds = max(1, math.ceil(requests.count() / self.entries_per_round))
            prompts = batch_requests(
                requests, self.lanes, self.max_entries, self.max_characters, n_rounds
            )
            # Write one file per round and lane, so each round reads only its own prompts without a shuffle.
            self._ask_in_rounds(scratch.store(prompts, "round_no", "lane"), n_rounds)

    def _ask_in_rounds(self, prompts: DataFrame, n_rounds: int) -> None:
        """Call the model in rounds. ID ranges are precomputed, so no round reads another's replies."""
        last_id, origin = self._last_reply()
        max_batch_no_by_round = dict(
            prompts.groupBy("round_no").agg(F.max("batch_no")).collect()
        )
        response = call_model(self.model, instructions_for(F.col("stage")), "prompt")
        for round_no in range(n_rounds):
            round_prompts = prompts.filter(F.col("round_no") == round_no).coalesce(
                self.lanes
            )
            self.replies.append(
                round_prompts.withColumn("answer", response).select(
                    (F.col("batch_no") + last_id).alias("reply_id"),
                    "stage",
                    F.current_timestamp().alias("replied_at"),
                    "entries",
                    "answer.*",
                    "prompt",
                    F.lit(PROMPT_VERSION).alias("prompt_version"),
                    F.lit(origin).alias(ORIGIN),
                )
            )
            last_id += max_batch_no_by_round.get(round_no, 0)

    def _last_reply(self) -> tuple[int, str]:
        """Return the highest reply ID and the origin, which namespaces this table's IDs even if it is moved."""
        last_id = origin = None
        if self.replies.exists():
            stored_replies = self.replies.read()
            origin_col = (
                F.col(ORIGIN) if ORIGIN in stored_replies.columns else F.lit(None)
            )
            last_id, origin = stored_replies.agg(
                F.max("reply_id"), F.max(origin_col)
            ).first()
        return last_id or 0, origin or f"drafts-{uuid.uuid4().hex}"
