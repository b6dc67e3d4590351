"""speechframes: speech analytics over collections and streams of audio, on Spark.

Audio files are scanned and decoded into frames, frames are scored for
speech, a two-threshold rule finds where utterances start and end, the
utterances are assembled and handed to a caller-supplied recogniser, and
frames are counted over event-time and arrival-time windows. Every step is a
``DataFrame -> DataFrame`` function, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
