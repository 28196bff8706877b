"""Loads the Java UDFs in this package, which call the JTS library bundled with Spark.

The sources are compiled in memory on first use by Janino, the compiler that Spark ships for its own
code generation, so neither a JDK nor a build step is needed. Janino has no lambdas and ignores type
arguments, which is why the sources use named classes and explicit casts.
"""

from __future__ import annotations

import functools
import io
import zipfile
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def call_java_udf(class_name: str, returns: DataType, *cols: Column | str) -> Column:
    """Apply a Java UDF, identified as ``Outer.Inner``, to the given columns."""
    context = SparkContext._active_spark_context
    java_cols = [(F.col(col) if isinstance(col, str) else col)._jc for col in cols]
    return Column(
        _load_udf(context, class_name, returns).apply(
            context._jvm.PythonUtils.toSeq(java_cols)
        )
    )


@functools.cache
def install(spark: SparkSession) -> None:
    """Distribute the compiled classes to the executors as a JAR.

    This runs automatically for the session that is active on first use, and other sessions share the JAR.
    Only additional sessions with ``spark.sql.artifact.isolation.enabled`` need to call it explicitly.
    """
    classes = _compile_java_sources(spark.sparkContext)
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for name in classes:
            jar.writestr(zipfile.ZipInfo(name), bytes(classes[name]))
    _get_jar_session(spark).addArtifact(jar_buffer.getvalue(), "arpent.jar")


@functools.cache
def _get_jar_session(spark: SparkSession) -> JavaObject:
    """Return the session that owns the JAR. Caching keeps it alive, since Spark discards a JAR with its session.

    A shared JAR uses a dedicated session. A streaming query would register a temporary copy of any JAR in
    the user's session, and executors started after the query would fail to fetch that copy.
    """
    is_isolated = (
        spark.conf.get("spark.sql.artifact.isolation.enabled").lower() == "true"
    )
    return spark._jsparkSession if is_isolated else spark._jsparkSession.newSession()


@functools.cache
def _load_udf(context: SparkContext, class_name: str, returns: DataType) -> JavaObject:
    java_type = context._jvm.org.apache.spark.sql.types.DataType.fromJson(
        returns.json()
    )
    instance = (
        _get_class_loader(context)
        .loadClass(f"{__name__}.{class_name.replace('.', '$')}")
        .newInstance()
    )
    return instance.returning(java_type).withName(class_name)


@functools.cache
def _get_class_loader(context: SparkContext) -> JavaObject:
    install(SparkSession.active())
    compiler_util = context._jvm.org.codehaus.commons.compiler.util
    resource_finder = compiler_util.resource.MapResourceFinder(
        _compile_java_sources(context)
    )
    return compiler_util.ResourceFinderClassLoader(
        resource_finder, _get_spark_class_loader(context)
    )


@functools.cache
def _compile_java_sources(context: SparkContext) -> JavaObject:
    """Compile the sources and return a Java map from class file name to bytecode."""
    janino = context._jvm.org.codehaus.janino
    resource = context._jvm.org.codehaus.commons.compiler.util.resource
    files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".java")
    ]
    sources = context._gateway.new_array(resource.Resource, len(files))
    for i, file in enumerate(files):
        sources[i] = resource.StringResource(
            file.name, file.read_text(encoding="utf-8")
        )
    classes = context._jvm.java.util.HashMap()
    compiler = janino.Compiler()
    compiler.setIClassLoader(
        janino.ClassLoaderIClassLoader(_get_spark_class_loader(context))
    )
    compiler.setClassFileCreator(resource.MapResourceCreator(classes))
    compiler.setDebugSource(True)
    compiler.setDebugLines(True)
    compiler.compile(sources)
    return classes


def _get_spark_class_loader(context: SparkContext) -> JavaObject:
    return context._jsc.getClass().getClassLoader()
