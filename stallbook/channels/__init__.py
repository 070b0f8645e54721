"""Supported marketplace channels and the extension point for adding new ones."""

from stallbook.channels.base import Channel, ChannelRegistry
from stallbook.channels.mercado_livre import MercadoLivre
from stallbook.channels.shopee import Shopee

MARKETPLACES = ChannelRegistry(MercadoLivre, Shopee)

__all__ = ["MARKETPLACES", "Channel", "ChannelRegistry", "MercadoLivre", "Shopee"]
