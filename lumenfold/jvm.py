"""Expose the Java helpers in ``kernels`` as Spark functions.

The helpers use APIs available only in the executor JVM: its image readers, and Hadoop file systems with the session's
configuration. Spark's bundled Janino compiler builds them on first use, so no build step or prebuilt JAR is needed.
"""

import functools
from collections.abc import Callable
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.session import write_code_archive

KERNELS = "lumenfold.kernels"


def create_helper(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a Java helper class, such as ``RgbDecoder`` or the nested ``FileAccess$Content``."""
    return _get_class_loader(spark).loadClass(f"{KERNELS}.{class_name}").newInstance()


@functools.cache
def function(
    spark: SparkSession, class_name: str, name: str, kind: str
) -> Callable[..., Column]:
    """Instantiate a helper that needs no configuration and wrap it with ``wrap_java_udf``."""
    return wrap_java_udf(spark, create_helper(spark, class_name), name, kind)


def wrap_java_udf(
    spark: SparkSession, helper: JavaObject, name: str, kind: str
) -> Callable[..., Column]:
    """Wrap a Java UDF as a function that takes Columns or column names. It appears as ``name`` in query plans."""
    # Use reflection because Py4J would otherwise resolve to the overload for Scala closures.
    gateway = spark.sparkContext._gateway
    java_lang = spark._jvm.java.lang
    arg_types = gateway.new_array(java_lang.Class, 2)
    arg_values = gateway.new_array(java_lang.Object, 2)
    arg_types[0], arg_types[1] = (
        helper.getClass().getInterfaces()[0],
        _get_spark_class(spark, "types.DataType")._java_lang_class,
    )
    arg_values[0], arg_values[1] = helper, _parse_data_type(spark, kind)
    udf_factory = _get_spark_class(spark, "functions")._java_lang_class.getMethod(
        "udf", arg_types
    )
    udf = udf_factory.invoke(None, arg_values).withName(name)

    def apply_udf(*cols: Column | str) -> Column:
        java_cols = [(F.col(col) if isinstance(col, str) else col)._jc for col in cols]
        return Column(udf.apply(spark._jvm.PythonUtils.toSeq(java_cols)))

    return apply_udf


def flat_map(df: DataFrame, helper: JavaObject, schema: str) -> DataFrame:
    """Apply a Java flat-map function to each row. Output rows are streamed one at a time, not buffered."""
    return DataFrame(
        df._jdf.flatMap(helper, _get_row_encoder(df.sparkSession, schema)),
        df.sparkSession,
    )


def map_partitions(df: DataFrame, helper: JavaObject, schema: str) -> DataFrame:
    """Apply a Java function to each partition and return the resulting rows."""
    return DataFrame(
        df._jdf.mapPartitions(helper, _get_row_encoder(df.sparkSession, schema)),
        df.sparkSession,
    )


def _get_row_encoder(spark: SparkSession, schema: str) -> JavaObject:
    return _get_spark_class(spark, "Encoders").row(_parse_data_type(spark, schema))


def _parse_data_type(spark: SparkSession, kind: str) -> JavaObject:
    return _get_spark_class(spark, "types.DataType").fromDDL(kind)


def _get_spark_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.spark.sql.{name}")


@functools.cache
def _get_class_loader(spark: SparkSession) -> JavaObject:
    """Compile the Java helpers, add them to the session as a JAR, and return their class loader.

    Sources are compiled in file name order, so each can depend only on files that sort before it.
    """
    sources = [
        file
        for file in resources.files(KERNELS).iterdir()
        if file.name.endswith(".java")
    ]
    loader = spark._jsparkSession.getClass().getClassLoader()
    class_files = {}
    for source in sorted(sources, key=lambda file: file.name):
        compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
        compiler.setParentClassLoader(loader)
        compiler.cook(source.read_text())
        loader = compiler.getClassLoader()
        class_files |= {
            f"{name.replace('.', '/')}.class": bytes(code)
            for name, code in compiler.getBytecodes().items()
        }
    spark.sql(f"ADD JAR {write_code_archive(class_files, '.jar').as_uri()}")
    return loader
