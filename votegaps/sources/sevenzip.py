"""Unpack nested 7z archives in the executor JVMs, using the decoder bundled with Spark.

``ArchiveWalk.java`` wraps the decoder in a UDF. It is compiled on first use with Janino, Spark's
codegen compiler, so no extra dependencies need to be installed on any node.
"""

from __future__ import annotations

import io
import zipfile
from importlib.resources import files
from threading import Lock

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf

from votegaps.files import Storage
from votegaps.functions.records import DENIED_SUFFIXES
from votegaps.scratch import get_application_dir

LOG_SUFFIX = ".dat"

_FUNCTION_NAME = "votegaps_archive_walk"
_ARCHIVE_ENTRIES_TYPE = (
    "array<struct<archive_name: string, archive_fault: string, entry_no: int, entry_name: string, "
    "depth: int, content: binary>>"
)

_registered_sessions: set[str] = set()
_registration_lock = Lock()


def walk_archive(spark: SparkSession, name: Column, content: Column) -> Column:
    """Return an archive's logs and errors, depth first, each with its innermost ``archive_name``.

    ``archive_fault`` is ``bad_archive`` if an archive cannot be opened, or ``bad_entry`` if a file
    cannot be extracted intact, in which case the rest of that archive is skipped. ``name`` and
    ``content`` must not be null.
    """
    with _registration_lock:
        session_id = spark._jsparkSession.sessionUUID()
        if session_id not in _registered_sessions:
            _register_function(spark)
            _registered_sessions.add(session_id)
    return call_udf(_FUNCTION_NAME, name, content)


def _register_function(spark: SparkSession) -> None:
    """Distribute the JAR to the executors and register the Java UDF in this session."""
    app_dir = get_application_dir(spark)
    jar_path = f"{app_dir}/{app_dir.rpartition('/')[2]}.jar"
    storage = Storage(spark, app_dir)
    if not storage.exists(jar_path):
        storage.write(jar_path, _build_jar(spark))
    spark.sql(f'ADD JAR "{jar_path}"')

    session = spark._jsparkSession
    udf_class = session.sharedState().jarClassLoader().loadClass("votegaps.ArchiveWalk")
    args = spark.sparkContext._gateway.new_array(spark._jvm.Object, 1)
    args[0] = " ".join([LOG_SUFFIX, *DENIED_SUFFIXES])
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        _ARCHIVE_ENTRIES_TYPE
    )
    session.udf().register(
        _FUNCTION_NAME, udf_class.getConstructors()[0].newInstance(args), return_type
    )


def _build_jar(spark: SparkSession) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        files(__package__).joinpath("ArchiveWalk.java").read_text(encoding="utf-8")
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    return buffer.getvalue()
