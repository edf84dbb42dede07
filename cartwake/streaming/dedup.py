"""Deduplicate messages that the tracker sent more than once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one message per distinct non-null payload and add its `payload_sha256`.

    The state store retains digests indefinitely, so duplicates are dropped however late they arrive. It has no
    partial aggregation, so each Arrow batch is deduplicated first, which reduces a hot payload's rows roughly
    a thousandfold before the shuffle. Only the digests leave the JVM for that step.
    """

    def is_first_occurrence(digests: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))

    return (
        messages.where("payload IS NOT NULL")
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .where(
            F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()("digest")
        )
        .dropDuplicates(["digest"])
        .withColumn("payload_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )
