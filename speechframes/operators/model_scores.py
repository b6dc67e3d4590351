"""Frame scores from a caller-supplied detector model that carries state through a recording.

A stateful model must see each recording's frames in order, from fresh state.
Frames are hash-partitioned by recording and sorted within partitions by
(recording, frame); a pandas iterator then streams each partition's Arrow
batches through the model, resetting it whenever the recording changes. Memory
stays at one batch; a recording is scored by one task, in order, because the
model's state makes the scan sequential.

The model factory is picklable: ``factory() -> model`` where
``model.reset()`` starts a recording and ``model(frame: np.ndarray[float32],
sample_rate: int) -> float`` returns a speech probability in [0, 1].
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframes.functions.audio import frame_size, pad_to

SCORE_SCHEMA = T.StructType([T.StructField("recording_id", T.StringType()),
                             T.StructField("frame_idx", T.LongType()),
                             T.StructField("score", T.DoubleType())])


def _score_partition(batches: Iterator[pd.DataFrame], factory: Callable) -> Iterator[pd.DataFrame]:
    model = factory()
    current = None
    for pdf in batches:
        scores = np.empty(len(pdf), dtype=np.float64)
        for i, row in enumerate(pdf.itertuples(index=False)):
            if row.recording_id != current:
                model.reset()
                current = row.recording_id
            scores[i] = float(model(np.asarray(row.samples, dtype=np.float32), int(row.sample_rate)))
        yield pd.DataFrame({"recording_id": pdf["recording_id"], "frame_idx": pdf["frame_idx"],
                            "score": np.clip(scores, 0.0, 1.0)})


def model_scores(frames: DataFrame, factory: Callable, pad: bool = True) -> DataFrame:
    """recording_id, frame_idx, score for distinct frames with samples, scored in order per recording.

    With ``pad`` a short frame is zero-padded to the detector's frame size
    (512 per channel at 16 kHz, else 256).
    """
    f = frames.where(F.col("samples").isNotNull()).dropDuplicates(["recording_id", "frame_idx"])
    if pad:
        f = f.withColumn("samples", pad_to(F.col("samples"), frame_size("sample_rate") * F.col("channels")))
    ordered = (f.select("recording_id", "frame_idx", "sample_rate", "samples")
               .repartition("recording_id")
               .sortWithinPartitions("recording_id", "frame_idx"))
    return ordered.mapInPandas(lambda it: _score_partition(it, factory), SCORE_SCHEMA)
