"""The two record kinds of the feed and how they are keyed and ordered."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refinery.sources import landing


@dataclass(frozen=True)
class Entity:
    """A record kind: its name, landed table, key and payload columns in table order."""

    name: str
    landed: str
    keys: tuple[str, ...]
    payload: tuple[str, ...]

    @property
    def tiebreak(self) -> tuple[str, ...]:
        return tuple(c for c in self.payload if c not in self.keys)

    def bronze(self, spark: SparkSession, folder: str) -> DataFrame:
        return landing.read_landed(spark, folder, self.landed)


POSTS = Entity("posts", landing.POST_VERSIONS, ("id",), ("id", "userId", "title", "body", "tag"))
COMMENTS = Entity("comments", landing.COMMENT_VERSIONS, ("id",), ("id", "postId", "name", "email", "body"))
ENTITIES = (POSTS, COMMENTS)
