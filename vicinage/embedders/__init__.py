"""Text embedding models. Every job takes an embedder as an argument."""

from vicinage.embedders.base import Embedder, Encoder
from vicinage.embedders.hashing import HashingEmbedder
from vicinage.embedders.latent import LatentEmbedder
from vicinage.embedders.neural import OnnxEmbedder
from vicinage.embedders.service import InProcessService, ServiceEmbedder

__all__ = [
    "Embedder",
    "Encoder",
    "HashingEmbedder",
    "InProcessService",
    "LatentEmbedder",
    "OnnxEmbedder",
    "ServiceEmbedder",
]
