"""Column expressions shared by batch and streaming jobs."""

from cardsentry.functions.scalar import *
from cardsentry.functions.scalar import __all__
