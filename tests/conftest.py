import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from sparkfixtures import duck, sf_dir, spark

__all__ = ["duck", "sf_dir", "spark"]
