"""Java helpers for features available in executor JVMs but not in Python workers.

These are Hadoop file systems with Spark's credentials, a JPEG decoder, and the vector types. Each
source file is compiled on first use with Spark's bundled Janino compiler and shipped to the
executors as a session artifact. Janino does not support generics or lambdas.
"""

import io
import threading
import zipfile
from contextlib import AbstractContextManager
from importlib import resources

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_udf
from pyspark.sql.types import DataType, StructType


def _get_compiler_lock(spark: SparkSession) -> AbstractContextManager:
    return vars(spark).setdefault("_taglens_compiler_lock", threading.RLock())


def add_source(spark: SparkSession, name: str, source: str) -> None:
    """Compile one Java source file and add its classes to the session."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            # Use ZipInfo's fixed default timestamp to keep the JAR reproducible.
            archive.writestr(
                zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"), bytecode
            )
    spark._jsparkSession.addArtifact(jar.getvalue(), f"taglens-{name}.jar")


def _load_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    artifact_manager = spark._jsparkSession.artifactManager()
    file_name = class_name.partition("$")[0]
    with _get_compiler_lock(spark):
        try:
            return artifact_manager.classloader().loadClass(f"taglens.{class_name}")
        except Py4JJavaError:
            source = (
                resources.files(__package__).joinpath(f"{file_name}.java").read_text()
            )
            add_source(spark, file_name, source)
            return artifact_manager.classloader().loadClass(f"taglens.{class_name}")


def _new_instance(spark: SparkSession, class_name: str, args: tuple) -> JavaObject:
    (constructor,) = _load_java_class(spark, class_name).getConstructors()
    return constructor.newInstance(spark._jvm.java.util.ArrayList(list(args)).toArray())


def _to_java_type(spark: SparkSession, data_type: DataType) -> JavaObject:
    return spark._jsparkSession.parseDataType(data_type.json())


def call_java_udf(
    class_name: str, return_type: DataType, *columns: Column | str
) -> Column:
    """Call the Java UDF implemented by `class_name`, registering it on first use."""
    spark = SparkSession.active()
    function_name = f"taglens_{class_name.replace('$', '_')}"
    with _get_compiler_lock(spark):
        if not spark.catalog.functionExists(function_name):
            java_udf = _new_instance(spark, class_name, ())
            java_type = _to_java_type(spark, return_type)
            spark._jsparkSession.udf().register(function_name, java_udf, java_type)
    return call_udf(function_name, *columns)


def map_partitions(
    df: DataFrame, class_name: str, args: tuple, schema: StructType
) -> DataFrame:
    """Apply a Java `MapPartitionsFunction`, constructed with `args`, to each partition."""
    spark = df.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(
        _to_java_type(spark, schema.toNullable())
    )
    return DataFrame(
        df._jdf.mapPartitions(_new_instance(spark, class_name, args), encoder), spark
    )
