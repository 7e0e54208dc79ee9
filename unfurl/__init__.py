"""unfurl: Spark-native jobs for tables whose records carry compressed JSON documents.

An envelope record holds a payload: base64 text of gzip-compressed JSON.
The library decodes, classifies, parses, nests, packs, audits and writes
such payloads as ordinary DataFrame transforms, so every step runs
distributed and composes with Spark SQL.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
