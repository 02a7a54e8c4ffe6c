"""Scalar Column functions applied to whole tables; all run inside the JVM."""

from pagemill.functions.scalars import *
