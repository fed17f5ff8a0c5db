"""Preconfigured streaming queries that process all available data in an input directory, then stop."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.runtime import create_scratch_dir
from priceflow.settings import DEMO, Settings
from priceflow.sources.inputs import Inputs
